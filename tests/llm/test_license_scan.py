import random
import re

from cityreach.llm.license_scan import NOTICES, PHRASES, find_notices


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_phrases_are_found_word_for_word(spark):
    rng = random.Random(1)
    parts = ["CC", "by", "cc-by", "General", "public LICENSE", "license", "All rights", "reserved.", "é", "x", "\n", "all"]
    rows = [(i, " ".join(rng.choices(parts, k=rng.randint(0, 40)))) for i in range(300)]
    rows += [(900, None), (None, "cc by"), (901, "cc by"), (901, "cc by"), (902, "by " * 100_000)]
    want = []
    for doc, text in rows:
        w = words(text)
        want.append((doc, len(w), sorted((i, label) for phrase, label in PHRASES.items() for i in range(len(w))
                                         if w[i:i + len(phrase.split())] == phrase.split())))
    got = find_notices(spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, places string"))
    assert sorted(((r.doc_id, r.n_words, sorted((p.start, p.label) for p in r.places if p.exact)) for r in got.collect()),
                  key=str) == sorted(want, key=str)


def test_changed_notices_are_found_and_scattered_words_are_not(spark):
    rows, want = [], []
    for i, (label, notice) in enumerate(NOTICES):
        w = notice.split()
        changed = [*w[:len(w) // 2], "really", *w[len(w) // 2:]] if len(w) > 8 else w
        rows.append((i, "some words before " + " ".join(changed).upper() + " and after"))
        want.append((i, label, 3))
    rng = random.Random(0)
    mixed = [w for _, notice in NOTICES for w in notice.split()]
    rows.append((99, " ".join(rng.choices(mixed, k=3000))))
    got = find_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    found = {(r.doc_id, p.label, p.start) for r in got for p in r.places if not p.exact}
    assert set(want) <= found and not any(doc == 99 for doc, *_ in found)
    assert find_notices(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_other_versions_and_related_licenses_are_told_apart(spark):
    changes = [("version 3", "version 2"), ("GNU General", "GNU Lesser General"), ("GNU General", "GNU Affero General"),
               ("Version 2.0", "Version 1.1"), ("v. 2.0", "v. 1.1"), ("BY-NC", "BY-NC-SA"), (" 4.0", " 3.0"),
               ("NonCommercial", "NonCommercial-NoDerivatives")]
    other = [notice.replace(*change) for _, notice in NOTICES for change in changes if change[0] in notice]
    same = ["licensed under the GNU General Public License, version 2, or version 3",
            "This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0"]
    got = find_notices(spark.createDataFrame(list(enumerate(other + same)), "doc_id long, text string")).collect()
    found = {r.doc_id: [p.label for p in r.places if not p.exact] for r in got}
    assert [found[i] for i in range(len(found))] == [[]] * len(other) + [["gpl-3.0"], ["mpl-2.0"]]
