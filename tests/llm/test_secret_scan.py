import base64
import gzip
import random
import re
import urllib.parse
import zlib

from hypothesis import given, settings
from hypothesis import strategies as st

from cityreach.llm.secret_scan import find_secrets, scan_secrets

# All credentials here are made up for the test.
SECRET = 'api_key = "k3yK3yK3y99"'


def by_definition(text):
    """The plain patterns, each over the whole text."""
    rules = [(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
             (r"AKIA[A-Z0-9]+", 0, 16), (r"[0-9a-f]+", 0, 32)]
    found = [(m.start(), k, m.end()) for k, (rule, group, least) in enumerate(rules)
             for m in re.finditer(rule, text) if len(m[group]) >= least]
    return [(("assign", "access", "hex")[k], i, j) for i, k, j in sorted(found)]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(["token", "Secret=", "PASSWORD", ":", " ", "'", '"', "=", "abcdefgh", "AKIA", "ABCDEF012345",
                                 "0123456789abcdef" * 2, "a", "é", "ſecret:", "api_KEY", "%", "\\u", "\n"])).map("".join))
def test_plain_findings_follow_the_patterns(text):
    assert [f[:3] for f in find_secrets(text) if f[3] == 0] == by_definition(text)


def test_nested_encodings_map_back_to_the_text():
    once = base64.b64encode(SECRET.encode()).decode()
    for code in (once, base64.b64encode(once.encode()).decode(), urllib.parse.quote(SECRET), urllib.parse.quote(once + "é"),
                 urllib.parse.quote(urllib.parse.quote(SECRET)), "".join(f"\\u{ord(c):04x}" for c in SECRET),
                 base64.b64encode(gzip.compress(SECRET.encode())).decode(),
                 base64.urlsafe_b64encode(zlib.compress(once.encode())).decode()):
        text = f"é before {code} after"
        found = find_secrets(text)
        assert [f[0] for f in found] == ["assign"] and found[0][3] > 0, code
        assert 9 <= found[0][1] < found[0][2] <= 9 + len(code)
    start, end = find_secrets("x " + urllib.parse.quote("é " + SECRET))[0][1:3]
    assert urllib.parse.unquote(("x " + urllib.parse.quote("é " + SECRET))[start:end]) == SECRET[:-1]


def test_only_the_value_is_escaped():
    for text, end in (('{"password": "abc\\u002fdefgh123"}', -2), ("token = abc%2Fdefgh123", None), ("x%20 token = %61bcdefgh. é", -2)):
        assert [(kind, text[i:j], depth) for kind, i, j, depth in find_secrets(text)] == [
            ("assign", text[re.search("password|token", text).start():end], 1)]


def test_layers_with_odd_characters_and_wrapped_base64():
    rng = random.Random(0)
    filler = "".join(chr(rng.randrange(33, 127)) for _ in range(300)).replace("%", "")
    for odd in ("\u00a0", "\ufeff", "\u200b", "\f", "\0", "é"):
        plain = f"{odd} {filler}\n{SECRET} {filler}".encode()
        for data in (plain, zlib.compress(plain), gzip.compress(b"first") + gzip.compress(plain), plain + b"\xff"):
            for wrapped in (base64.encodebytes(data).decode(), base64.b64encode(data).decode(),
                            base64.encodebytes(data).decode().replace("\n", "\r\n  ")):
                for before in ("", "see\n", "some/long/path/to/a/file\n"):
                    found = find_secrets(f"{before}{wrapped} after")
                    assert [f[0] for f in found] == ["assign"], (odd, before, wrapped)
                    assert len(before) <= found[0][1] < found[0][2] <= len(before + wrapped)
    once = base64.b64encode(SECRET.encode()).decode()
    assert len(find_secrets(f"{once} and {once}")) == 2


def test_oversize_layers_are_reported_and_loops_end():
    packed = base64.b64encode(zlib.compress(b"a" * 100_000)).decode()
    assert [f[0] for f in find_secrets(packed, largest=1000)] == ["hex", "oversize"]
    assert find_secrets("%25" * 50 + " %zz \\u12") == []


def test_large_layers_are_searched_in_parts():
    inner = base64.b64encode(zlib.compress(SECRET.encode())).decode()
    for secret, depth in ((SECRET, 1), (inner, 2), (urllib.parse.quote(SECRET), 2)):
        for before in (0, 970, 1490, 1990, 50_000, 99_990):
            plain = "- " * (before // 2) + secret + " -" * (50_000 - before // 2)
            packed = base64.b64encode(zlib.compress(plain.encode())).decode()
            assert find_secrets(f"x {packed}", largest=1000) == [("assign", 2, 2 + len(packed.rstrip("=")), depth)]


def test_odd_rows(spark):
    rows = [(1, None, "x"), (2, "", "x"), (None, "token=abcdefgh", "x"), (3, "w" * 3_000_000, "x"), (3, "% " * 100_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, secrets string")
    found = scan_secrets(docs).collect()
    assert [len(r.secrets) for r in found] == [0, 0, 1, 0, 0]
    assert scan_secrets(docs.limit(0)).count() == 0
