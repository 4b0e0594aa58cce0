"""Column expressions for text: cleaning, white space, words, case, ASCII folding.

All of these are built-in Spark expressions, so they stay inside whole-stage codegen.
White space means what Python's `str.split()` treats as white space: the six ASCII
controls, U+001C to U+001F, the space and the Unicode separators listed below.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 white-space code points of Python's str.isspace(), as a Java regex class body. Single
# characters and one category are matched faster than the same set written as ranges.
WS_CHARS = r"\t\n\x0B\f\r\x1C\x1D\x1E\x1F \x{85}\x{A0}\p{Z}"
WS = f"[{WS_CHARS}]"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space (Python `str.strip()`)."""
    return F.regexp_replace(col_(c), f"^{WS}+|{WS}+$", "")


def collapse_ws(c: Column | str) -> Column:
    """Turn every run of white space into one space and strip the ends."""
    return F.trim(F.regexp_replace(col_(c), f"{WS}+", " "))


def word_count(c: Column | str) -> Column:
    """Number of maximal non-white-space runs; null counts 0.

    Cuts at white space, as matching all the characters in between takes far longer.
    """
    return F.coalesce(F.array_size(F.array_remove(F.split(col_(c), f"{WS}+"), "")), F.lit(0)).cast("int")


def normalized_word_count(c: Column | str) -> Column:
    """Word count of text whose white space is already collapsed to single spaces."""
    c = col_(c)
    spaces = F.octet_length(c) - F.octet_length(F.replace(c, F.lit(" "), F.lit("")))
    return F.when(c.isNull() | (c == ""), F.lit(0)).otherwise(spaces + 1).cast("int")


def words(c: Column | str) -> Column:
    """The white-space-separated words of a text, as an array (empty for null or blank)."""
    s = strip_ws(col_(c))
    return F.when(s.isNull() | (s == ""), F.array().cast("array<string>")).otherwise(
        F.split(s, f"{WS}+"))


def clean_words(c: Column | str) -> Column:
    """The words of text whose white space is already collapsed to single spaces and
    trimmed (clean text), as an array (empty for null or empty)."""
    c = col_(c)
    return F.when(c.isNull() | (c == ""), F.array().cast("array<string>")).otherwise(F.split(c, " "))


def truncate_word_array(w: Column, n: int) -> Column:
    """First n words of an array joined by single spaces, plus '...' if words were cut."""
    head = F.array_join(F.slice(w, 1, n), " ")
    return F.when(F.size(w) > n, F.concat(head, F.lit("..."))).otherwise(head)


def truncate_words(c: Column | str, n: int) -> Column:
    """First n words joined by single spaces, plus '...' if words were cut; null gives ''."""
    return truncate_word_array(words(c), n)


def contains_any(c: Column | str, needles) -> Column:
    """True when any needle occurs as a substring of c (c already lower-cased)."""
    c = col_(c)
    out = None
    for n in needles:
        term = c.contains(n)
        out = term if out is None else (out | term)
    return F.coalesce(out, F.lit(False)) if out is not None else F.lit(False)


def capitalize(c: Column | str) -> Column:
    """Python `str.capitalize()`: first character upper-cased, the rest lower-cased."""
    c = col_(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def fold_to_ascii_expr(c: Column | str) -> Column:
    """Keep ASCII, turn non-ASCII Zs/Po/Pd into spaces, delete the rest, collapse white space."""
    c = F.regexp_replace(col_(c), r"[^\x00-\x7F\p{Zs}\p{Po}\p{Pd}]", "")
    c = F.regexp_replace(c, r"[^\x00-\x7F]", " ")
    return F.trim(F.regexp_replace(c, r"[\t\n\x0B\f\r\x1C-\x1F ]+", " "))


@lru_cache(maxsize=1)
def _digit_translation() -> tuple[str, str]:
    """Every non-ASCII Unicode decimal digit and its ASCII value, derived from unicodedata."""
    src, dst = [], []
    for cp in range(0x80, 0x110000):
        ch = chr(cp)
        d = unicodedata.decimal(ch, None)
        if d is not None and unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(d))
    return "".join(src), "".join(dst)


def ascii_digits(c: Column | str) -> Column:
    """Replace non-ASCII decimal digits by their ASCII digit."""
    src, dst = _digit_translation()
    return F.translate(col_(c), src, dst)
