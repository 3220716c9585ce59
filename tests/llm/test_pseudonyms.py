import itertools
import re

from cityreach.llm.pseudonyms import _check_digit, permute, pseudonymise, replace_personal_data

KEY = b"a key made up for the test"


def test_permutation_is_one_to_one_within_its_bounds():
    for sizes in ([10, 10, 10], [3, 26, 2, 5], [7], [200, 12]):
        every = list(itertools.product(*map(range, sizes)))
        assert sorted(tuple(permute(list(s), sizes, KEY)) for s in every) == every


def test_pseudonyms_keep_format_and_links():
    # made-up personal data
    values = ["jo.doe7@mail.example.com", "64.147.79.24", "1987-02-28", "28/02/1987", "4111 1111 1111 1111",
              "4111111111111111", "+1 (136) 555-7479", "(136) 555-7479", "136-555-7479"]
    for value in values:
        new, counts = pseudonymise(f"see {value}, again {value}!", KEY)
        assert sum(counts.values()) == 2, value
        first, second = re.fullmatch(r"see (.*), again (.*)!", new).groups()
        assert first == second != value
        if "." not in value or "@" in value:
            assert re.sub(r"\d", "9", re.sub("[a-z]", "a", first)) != "" and len(first) == len(value)
    digits = [int(c) for c in pseudonymise("4111111111111111", KEY)[0]]
    assert _check_digit(digits[:-1]) == digits[-1]
    assert pseudonymise("4111 1111 1111 1111", KEY)[0].replace(" ", "") == pseudonymise("4111111111111111", KEY)[0]


def test_phone_numbers_end_before_other_numbers():
    # made-up personal data
    for phone in ("+1 (555) 123-4567", "+1 555.123.4567", "+15551234567", "+44 20 7946 0958", "+44 (0)20 7946 0958",
                  "+33 1 23 45 67 89", "+49 (30) 1234567", "+45 12 34 56 78", "+595 21 123 4567", "(555) 123-4567"):
        alone, counts = pseudonymise(phone, KEY)
        assert counts["phone"] == 1 and alone != phone and (phone[0] == "(" or alone[:2] == phone[:2]), phone
        for after, kind in (("192.168.10.20", "address"), ("2024-03-05", "date"), ("4111 1111 1111 1111", "card")):
            new, counts = pseudonymise(f"{phone} {after}", KEY)
            assert new == f"{alone} {pseudonymise(after, KEY)[0]}" and counts[kind] == counts["phone"] == 1, (phone, after)
        if phone[:4] != "+595":
            assert pseudonymise(f"{phone} 2024 5", KEY)[0] == f"{alone} 2024 5", phone
    links = {re.sub(r"\D", "", pseudonymise(p, KEY)[0])[-10:] for p in ("+1 (555) 123-4567", "+15551234567", "555-123-4567")}
    assert len(links) == 1


def test_dates_in_timestamps_and_with_the_month_first():
    # made-up personal data
    plain = pseudonymise("2024-03-25", KEY)[0]
    for time in ("T10:11:12", "T10:11:12.5Z", "t10:11", "Z", " 10:11:12", "T101112"):
        assert pseudonymise(f"2024-03-25{time}", KEY)[0] == plain + time != f"2024-03-25{time}"
    year, month, day = plain.split("-")
    assert pseudonymise("03/25/2024 25/03/2024", KEY)[0] == f"{month}/{day}/{year} {day}/{month}/{year}"
    every = [f"{a:02}/{b:02}/1980" for a in range(1, 32) for b in range(1, 32) if min(a, b) <= 12 and max(a, b) < 29]
    assert len({pseudonymise(date, KEY)[0] for date in every}) == len(every)
    assert pseudonymise("13/25/1980 2024-03-25x", KEY)[0] == "13/25/1980 2024-03-25x"


def test_other_numbers_stay():
    text = "4111111111111112 999.1.1.1 1.2.3.4.5 2023-02-30 1850-01-01 12345 a@b 3.14 v1.2.3 10-20 $$$ 100%"
    assert pseudonymise(text, KEY) == (text, dict.fromkeys(["email", "address", "date", "card", "phone"], 0))


def test_odd_rows(spark):
    rows = [(1, None, 3), (2, "", 3), (None, "64.147.79.24", 3), (4, "1 " * 500_000, 3), (4, "a." * 500_000, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, replaced int")
    found = replace_personal_data(docs, "key").collect()
    assert [sum(r.replaced) for r in found] == [0, 0, 1, 0, 0]
    assert found[0].text is None and found[2].text != rows[2][1] and found[3].text == rows[3][1]
    assert replace_personal_data(docs.limit(0), "key").count() == 0
