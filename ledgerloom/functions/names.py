"""Person-name normalisation used as an identity-matching key."""

from __future__ import annotations

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's \s without the Unicode flag is exactly the ASCII whitespace set
# (space, tab, LF, VT, FF, CR); a no-break space is left alone on purpose.
_ASCII_WHITESPACE_RUN = r"\s+"


def normalize_name(col: Column | str) -> Column:
    """Upper-case (Unicode default mapping), collapse each run of ASCII
    whitespace to one space, then strip leading and trailing spaces.

    Idempotent: normalising twice equals normalising once.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(F.regexp_replace(F.upper(c), _ASCII_WHITESPACE_RUN, " "))


@cache
def _letters() -> tuple[str, str]:
    """Letters with accents, and the letters without them at the same places."""
    found = {"Đ": "D", "đ": "d"}
    for code in range(0xC0, 0x2000):
        letter, *marks = unicodedata.normalize("NFD", chr(code))
        if marks and all(unicodedata.combining(x) for x in marks):
            found[chr(code)] = letter
    return "".join(found), "".join(found.values())


def plain_letters(col: Column | str) -> Column:
    """Text without accents, whether letters are composed or decomposed: Ơ is O, Đ is D."""
    return F.regexp_replace(F.translate(col, *_letters()), r"\p{M}+", "")


def words(col: Column | str) -> Column:
    """The distinct parts of a text between white space, no-break spaces included."""
    return F.array_distinct(F.filter(F.split(col, r"[\s\p{Z}\x85]+"), lambda w: w != ""))
