"""Text expressions used to clean the ad register: all built-in Spark functions."""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

CITY = "Ciudad de Buenos Aires"
COUNTRY = "Argentina"

# Street abbreviation rules, applied in this order after title-casing. Each pattern is
# case-sensitive, matches whole words only and takes one trailing dot with it.
STREET_RULES: list[tuple[str, str]] = [
    (r"\bAvda\b\.?", "Avenida"),
    (r"\bAv\b\.?", "Avenida"),
    (r"\bPje\b\.?", ""),
    (r"\bBlvd\b\.?", ""),
    (r"\bPte\b\.?(?=\s)", ""),
    (r"\bGob\b\.?(?=\s)", ""),
    (r"\bDr\b\.?(?=\s)", ""),
    (r"\bInt\b\.?(?=\s)", ""),
    (r"\bTte Gral\b\.?(?=\s)", ""),
    (r"\bSdo\b\.?", "Soldado"),
    (r"\bGral\b\.?", "General"),
    (r"\bCnel\b\.?", "Coronel"),
    (r"\bAlmte\b\.?", "Almirante"),
    (r"\bCmdro\b\.?", "Comodoro"),
    (r"\bRgto\b\.?", "Regimiento"),
    (r"\bFgta\b\.?", "Fragata"),
]


def normalize_column_name(name: str) -> str:
    """Strip accents, lower-case, trim, runs of spaces to one underscore, drop dots."""
    decomposed = unicodedata.normalize("NFKD", name)
    ascii_name = "".join(c for c in decomposed if not unicodedata.combining(c))
    return re.sub(r" +", "_", ascii_name.lower().strip()).replace(".", "")


def null_if_blank(c: Column) -> Column:
    """'' and the text 'NULL' count as missing values."""
    return F.when(c.isin("", "NULL"), F.lit(None)).otherwise(c)


def title_case(c: Column) -> Column:
    """Upper-case the first letter after any non-letter, lower-case every other letter.

    'AV. LOS ROBLES' gives 'Av. Los Robles' and "o'higgins" gives "O'Higgins".
    """
    pieces = F.split(F.lower(c), r"(?<=[^\p{L}])")
    capped = F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30)))
    return F.when(c.isNull(), F.lit(None)).otherwise(F.array_join(capped, ""))


def normalize_street(c: Column) -> Column:
    """Title-case a street name, expand or remove abbreviations and collapse white space.

    White space is collapsed before the rules too, so two-word rules match whatever the spacing.
    """
    out = F.regexp_replace(title_case(c), r"(?U)\s+", " ")
    for pattern, repl in STREET_RULES:
        out = F.regexp_replace(out, F.lit("(?U)" + pattern), F.lit(repl))
    return F.trim(F.regexp_replace(out, r"(?U)\s+", " "))


def plain_number(c: Column) -> Column:
    """Trimmed text that is a plain decimal number, else null: no exponents, type suffixes, NaN or infinity."""
    text = F.trim(c)
    return F.when(text.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"), text)


def house_number(c: Column) -> Column:
    """Integer text of a house number ('1234.0' gives '1234'); '' when missing, not numeric or beyond 64 bits."""
    whole = F.regexp_extract(plain_number(c), r"^([+-]?[0-9]*)", 1)
    return F.coalesce(whole.try_cast("long").cast("string"), F.when(plain_number(c).rlike(r"^[+-]?\."), F.lit("0")), F.lit(""))


def compose_address(street_norm: Column, number_text: Column) -> Column:
    """'street number, city, country' with collapsed spaces and doubled commas removed."""
    raw = F.concat(street_norm, F.lit(" "), number_text, F.lit(f", {CITY}, {COUNTRY}"))
    tidy = F.trim(F.regexp_replace(raw, r"(?U)\s+", " "))
    tidy = F.regexp_replace(tidy, r"(?U),\s*,", ",")
    return F.when(street_norm.isNull(), F.lit(None)).otherwise(tidy)


def address_key(full_address: Column) -> Column:
    """Cache key of an address: trimmed and lower-cased."""
    return F.lower(F.trim(full_address))


def parse_decimal_comma(c: Column) -> Column:
    """Coordinate text to double, accepting a decimal comma; junk gives null."""
    return plain_number(F.translate(c, ",", ".")).try_cast("double")
