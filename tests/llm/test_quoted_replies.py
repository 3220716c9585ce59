from cityreach.llm.quoted_replies import order_replies

SCHEMA = "conv_id long, turn long, role string, text string"


def test_replies_follow_what_they_quote(spark):
    # chat turns made up for the test
    rows = [
        (1, 0, "user", "Where is the key?\nIt was here."),
        (1, 1, "user", "What about lunch?"),
        (1, 2, "assistant", "> where is  the KEY?\nUnder the mat."),
        (1, 3, "assistant", "> What about lunch?\nAt noon."),
        (1, 4, "user", "> > Where is the key?\n>> It was here.\n> Under the mat.\nFound it.\n\n"),
        (1, 5, "user", "> never written\nHello"),
        (2, 0, "user", "Under the mat."),
    ]
    got = {(r.conv_id, r.turn): r for r in order_replies(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [(got[1, t].reply_to, got[1, t].thread) for t in range(6)] == [
        (None, 0), (None, 1), (0, 0), (1, 1), (2, 0), (None, 5)]
    assert got[1, 4].quoted_turns == [0, 2] and got[1, 4].text == "Found it."
    assert got[1, 2].chat == "<|assistant|>\nUnder the mat.\n" and got[2, 0].reply_to is None


def test_long_chain_and_odd_rows(spark):
    rows = [(1, t, "user", f"> message {t - 1}\nmessage {t}") for t in range(100)]
    rows += [(None, 1, None, None), (2, None, "user", "> message 1"), (3, 1, "user", "same"), (3, 1, "user", "same"),
             (3, 2, "user", "> same\n>\n>>> \nsame"), (4, 0, "user", "x " * 500_000)]
    docs = spark.createDataFrame([(*r, 1, "t") for r in rows], SCHEMA + ", level int, thread string")
    got = order_replies(docs).collect()
    assert len(got) == len(rows)
    assert {r.thread for r in got if r.conv_id == 1} == {0}
    assert [r.reply_to for r in got if r.conv_id == 3 and r.turn == 2] == [1]
    assert [(r.role, r.text) for r in got if r.conv_id is None] == [("user", "")]
    assert order_replies(docs.limit(0)).count() == 0
    assert "Python" not in order_replies(docs)._jdf.queryExecution().toString()
