"""Format-preserving pseudonyms for personal data.

A value is cut into symbols, each with the number of values it may take (10 for a digit, 26 for a letter,
256 for a part of an IP address). A keyed Feistel network permutes the whole sequence within these bounds, so every
pseudonym looks like its original, different values stay different, and equal values stay linked in all texts.
"""

from __future__ import annotations

import hashlib
import hmac
import re
from calendar import monthrange
from collections.abc import Callable, Iterator
from itertools import chain, repeat

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from cityreach.llm.words import chunks
from cityreach.session import ship_kernels

ROUNDS = 10


def permute(symbols: list[int], sizes: list[int], key: bytes) -> list[int]:
    """A keyed permutation of all sequences with ``0 <= symbols[i] < sizes[i]``."""
    cut, symbols = len(symbols) // 2, list(symbols)
    for turn in range(ROUNDS):
        changed, fixed = (range(cut), symbols[cut:]) if turn % 2 else (range(cut, len(symbols)), symbols[:cut])
        stream = hmac.digest(key, bytes((turn, len(symbols))) + b",".join(b"%d" % s for s in fixed), "sha512")
        while len(stream) < 4 * len(changed):
            stream += hashlib.sha512(stream).digest()
        for k, i in enumerate(changed):
            symbols[i] = (symbols[i] + int.from_bytes(stream[4 * k:4 * k + 4])) % sizes[i]
    return symbols


def _check_digit(digits: list[int]) -> int:
    """The last digit of a card number with these digits before it."""
    return -sum(d if i % 2 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))) % 10


def _characters(text: str, key: bytes) -> str:
    """Permutes digits, small and capital letters of ASCII among their like; the rest stays."""
    ranges = [(i, 48, 10) if c.isdigit() else (i, 97, 26) if c.islower() else (i, 65, 26)
              for i, c in enumerate(text) if c.isascii() and c.isalnum()]
    out = list(text)
    if ranges:
        new = permute([ord(text[i]) - low for i, low, _ in ranges], [size for *_, size in ranges], key)
        for (i, low, _), symbol in zip(ranges, new):
            out[i] = chr(low + symbol)
    return "".join(out)


def _card(found: re.Match, key: bytes) -> str | None:
    digits = [int(c) for c in found[0] if c.isdigit()]
    if not 13 <= len(digits) <= 19 or _check_digit(digits[:-1]) != digits[-1]:
        return None
    new = permute(digits[:-1], [10] * (len(digits) - 1), key)
    new = iter([*new, _check_digit(new)])
    return "".join(str(next(new)) if c.isdigit() else c for c in found[0])


def _address(found: re.Match, key: bytes) -> str | None:
    parts = [int(p) for p in found[0].split(".")]
    return ".".join(map(str, permute(parts, [256] * 4, key))) if max(parts) < 256 else None


def _date(found: re.Match, key: bytes) -> str | None:
    """A date of the years 1900 to 2099; month first where day first is no date.

    The permutation is repeated until it gives a date again. Days above 12 stay above 12, so that a date with the month first
    can't be read as another one.
    """
    digits = [int(g) for g in found.groups()[1:] if g and g.isdigit()]

    def valid(year: int, month: int, day: int) -> bool:
        return 1900 <= year < 2100 and 1 <= month <= 12 and 1 <= day <= monthrange(year, month)[1]

    for order in ("ymd",) if found["year_first"] else ("dmy", "mdy"):
        date = dict(zip(order, digits))
        if valid(date["y"], date["m"], date["d"]):
            break
    else:
        return None
    symbols = [date["y"] - 1900, date["m"] - 1, date["d"] - 1]
    while True:
        symbols = permute(symbols, [200, 12, 31], key)
        new = {"y": symbols[0] + 1900, "m": symbols[1] + 1, "d": symbols[2] + 1}
        if valid(new["y"], new["m"], new["d"]) and (new["d"] > 12) == (date["d"] > 12):
            sign = found[0][4 if order == "ymd" else 2]
            return sign.join(f"{new[name]:0{4 if name == 'y' else 2}d}" for name in order)


#: Country codes by the most digits that a number may have after them; other numbers have up to 15 in all.
_CODES = {
    8: "45|47|53|65|852",
    9: "27|3[1-46]|4[0168]|5[16]|61|66|93|94|351|353|380|420|421|97[12]",
    10: "1|7|20|30|44|52|57|58|60|63|64|8[124]|9[01258]",
    11: "39|49|54|55|86",
}
_COUNTRY = re.compile(r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})(?:[ .-]?\(0\))?")


def _phone_pattern() -> str:
    """A number ends with the last group of digits that fits its country, so a number after it isn't taken for a part."""
    more = r"(?:\)[ .-]?|[ .-](?:\(|(?=\d\d)))?\d"
    known = [rf"(?:{codes})(?:[ .-]?\(0\))?[ .-]?\(?\d(?:{more}){{6,{most - 1}}}(?!\w)" for most, codes in _CODES.items()]
    return (rf"(?<![\w.+-])(?:\+(?:{'|'.join(known)}|\d(?:(?:[ .-]?\(|\)[ .-]?|[ .-])?\d){{7,14}}(?!\w))"
            r"|(?:\(\d{3}\) ?|\d{3}-)\d{3}-\d{4}(?!\w|-\d))")


def _phone(found: re.Match, key: bytes) -> str | None:
    """Keeps the country code and the way the digits are grouped."""
    country = _COUNTRY.match(found[0])
    country = country[0] if country else ""
    # the same number is the same person however it is grouped
    rest = found[0][len(country):]
    digits = "".join(c for c in rest if c.isdigit())
    if len(digits) < 7:
        return None
    new = iter(_characters(digits, key))
    return country + "".join(next(new) if c.isdigit() else c for c in rest)


def _email(found: re.Match, key: bytes) -> str | None:
    """Keeps the top-level domain; addresses at one host stay at one host."""
    host, dot, top = found[2].rpartition(".")
    return f"{_characters(found[1], key + host.lower().encode())}@{_characters(host.lower(), key)}{dot}{top}"


#: Kind, pattern and what makes a pseudonym of a match, or None where the match isn't valid. Cards come last, as
#: their pattern takes any digits.
KINDS: list[tuple[str, re.Pattern, Callable[[re.Match, bytes], str | None]]] = [
    ("email", re.compile(r"(?<![\w.+-])([A-Za-z0-9_+-]++(?:\.[A-Za-z0-9_+-]+)*+)@((?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,})"), _email),
    ("address", re.compile(r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d)"), _address),
    ("date", re.compile(r"(?<![\w/.-])(?:(?P<year_first>(\d{4})([-/.])(\d\d)\3(\d\d))|(\d\d)([-/.])(\d\d)\7(\d{4}))"
                        r"(?:(?=[Tt]\d\d|Z\b)|(?![\w]|[/-]\d))"), _date),
    ("phone", re.compile(_phone_pattern(), re.ASCII), _phone),
    ("card", re.compile(r"(?<![\w.+-])\d(?:[ -]?\d){12,18}(?![\w]|[.-]\d)"), _card),
]
_COUNTED = ["email", "address", "date", "card", "phone"]
_ANY = re.compile(r"[0-9@]")


def pseudonymise(text: str, key: bytes) -> tuple[str, dict[str, int]]:
    """The text with pseudonyms, and how many values of each kind it had. Kinds come in order; no value is taken twice."""
    counts = dict.fromkeys(_COUNTED, 0)
    if not _ANY.search(text):
        return text, counts
    taken: list[tuple[int, int, str]] = []
    for kind, pattern, make in KINDS:
        if kind == "email" and "@" not in text:
            continue
        # only between the values taken so far, so none of them hides a value beside it
        begins, ends = [0, *(high for _, high, _ in taken)], [*(low for low, *_ in taken), len(text)]
        for found in chain.from_iterable(map(pattern.finditer, repeat(text), begins, ends)):
            new = make(found, key + kind.encode())
            if new is not None:
                taken.append((*found.span(), new))
                counts[kind] += 1
        taken.sort()
    parts, done = [], 0
    for low, high, new in taken:
        parts += text[done:low], new
        done = high
    return "".join([*parts, text[done:]]), counts


def replace_personal_data(docs: DataFrame, key: str, text_column: str = "text", name: str = "replaced") -> DataFrame:
    """``docs`` with pseudonyms in the text, and a column ``name``: how many values of each kind were replaced.

    Replaced are e-mail addresses, IPv4 addresses, dates of 1900 to 2099, card numbers with a right check
    digit, and phone numbers. Numbers that fail these tests stay. Null stays null with no counts above 0.
    Whoever has ``key`` can link values to pseudonyms; the same key gives the same pseudonyms in every run.
    A column that is already called ``name`` is replaced.
    """
    ship_kernels()
    docs = docs.drop(name)
    secret = hashlib.sha256(key.encode()).digest()
    field = T.StructType([T.StructField(kind, T.IntegerType()) for kind in _COUNTED])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, text_column):
            at = batch.schema.get_field_index(text_column)
            texts = batch.column(at).to_pylist()
            found = [pseudonymise(text or "", secret) for text in texts]
            columns = list(batch.columns)
            columns[at] = pa.array([None if old is None else new for old, (new, _) in zip(texts, found)], columns[at].type)
            counts = pa.array([c for _, c in found], pa.struct([(kind, pa.int32()) for kind in _COUNTED]))
            yield pa.RecordBatch.from_arrays([*columns, counts], [*batch.schema.names, name])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(name, field)]))
