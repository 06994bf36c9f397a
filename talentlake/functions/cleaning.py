"""Cleaning rules for raw HR values, as Column expressions (all JVM-side)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date layouts seen in HRIS birth dates, tried in this order; the first that
# parses wins. "d MMM yyyy" uses English month abbreviations.
BIRTH_DATE_FORMATS = ("yyyy-MM-dd", "dd/MM/yyyy", "yyyy/MM/dd", "d MMM yyyy")

# Canonical gender values and the spellings that map to them.
GENDER_CODES = {"m": "Male", "male": "Male", "f": "Female", "female": "Female",
                "o": "Other", "other": "Other"}


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def normalize_email(col: Column) -> Column:
    """Trim blanks (U+0020 only, tabs survive) and lower-case; null stays null."""
    return F.lower(F.trim(col))


def normalize_phone(col: Column) -> Column:
    """Keep the digits 0-9 only, so 'n/a' becomes ''; null stays null."""
    return F.regexp_replace(col, "[^0-9]", "")


def normalize_gender(col: Column) -> Column:
    """Male, Female or Other from any case or abbreviation, else null."""
    key = F.lower(strip_ws(col))
    expr = F.lit(None).cast("string")
    for raw, canonical in GENDER_CODES.items():
        expr = F.when(key == raw, F.lit(canonical)).otherwise(expr)
    return expr


def parse_date(col: Column, formats=BIRTH_DATE_FORMATS) -> Column:
    """First format that parses, else null (no error on junk)."""
    return F.coalesce(*[F.try_to_date(col, fmt) for fmt in formats])


def full_name(first: Column, last: Column) -> Column:
    """First and last name joined by one blank; null if either is null."""
    return F.concat(first, F.lit(" "), last)


def standardize_address(col: Column) -> Column:
    """Collapse white space, expand 'st.'/'w.' and capitalise each word.

    Whole words 'st.' and 'w.' (any case) become 'Street' and 'Ward'; then
    every blank-separated word gets an upper-case first letter and the rest
    lower-case. Null stays null.
    """
    s = F.regexp_replace(col, r"\s+", " ")
    s = F.trim(s)
    s = F.regexp_replace(s, r"(?i)(^|(?<= ))st\.(?=$| )", "Street")
    s = F.regexp_replace(s, r"(?i)(^|(?<= ))w\.(?=$| )", "Ward")
    words = F.split(s, " ")
    cap = F.transform(words, lambda w: F.concat(F.upper(F.substring(w, 1, 1)),
                                                F.lower(F.substring(w, 2, 1 << 30))))
    return F.when(col.isNull(), F.lit(None).cast("string")).otherwise(F.array_join(cap, " "))


def canonical_choice(col: Column, choices) -> Column:
    """Trimmed, case-insensitive match to one of ``choices``, written canonically."""
    key = F.lower(strip_ws(col))
    expr = F.lit(None).cast("string")
    for choice in choices:
        expr = F.when(key == choice.lower(), F.lit(choice)).otherwise(expr)
    return expr


def parse_string_array(col: Column) -> Column:
    """A JSON array of strings to array<string>; any other text to null."""
    # from_json alone would also turn numbers and objects into strings
    kind = F.schema_of_variant(F.try_parse_json(col))
    return F.when(kind.isin("ARRAY<STRING>", "ARRAY<VOID>"), F.from_json(col, "array<string>"))
