"""Review text to clean text: character references decoded, markup gone, white space collapsed.

Character references follow HTML5 (named, decimal and hex, including the legacy forms without a
semicolon), which Spark has no built-in for, so texts go to Python in Arrow batches anyway. There
each step works on a whole batch and rewrites only the texts that hold what it looks for.
"""

from __future__ import annotations

import html

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructField, StructType

from .phrases import find_phrases

TAG = r"<[^>]+>"
#: How tokens in brackets begin, and their pattern, in the order in which they are replaced by a space.
TOKENS = (("[[", r"\[\[[A-Z]+:[^\]]*\]\]"), ("[", r"\[[A-Z]+:[^\]]*\]"))
#: Python's white space but the space itself, as the inside of a character class.
OTHER_SPACE = (r"\t\n\x0B\f\r\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
               r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}")
#: White space that isn't a single space already. Leaving those out spares a replacement per word.
SPACES = f"[{OTHER_SPACE}][ {OTHER_SPACE}]*| [ {OTHER_SPACE}]+"


def _rewrite(texts: pa.Array, mask: pa.Array, change) -> pa.Array:
    """Change the texts that the mask marks; the others stay as they are."""
    return pc.replace_with_mask(texts, mask, change(texts.filter(mask))) if pc.any(mask).as_py() else texts


def clean_texts(texts: pa.Array, tag: str = TAG) -> pa.Array:
    """The clean text of each text, null where nothing is left."""
    texts = _rewrite(texts, pc.match_substring(texts, "&"),
                     lambda some: pa.array([html.unescape(t) for t in some.to_pylist()], some.type))
    for sign, pattern in (("<", tag), *TOKENS):
        texts = _rewrite(texts, pc.match_substring(texts, sign),
                         lambda some, pattern=pattern: pc.replace_substring_regex(some, pattern, " "))
    texts = _rewrite(texts, pc.match_substring_regex(texts, f"[{OTHER_SPACE}]|  "),
                     lambda some: pc.replace_substring_regex(some, SPACES, " "))
    texts = pc.ascii_trim(texts, " ")
    return pc.if_else(pc.equal(texts, ""), pa.scalar(None, texts.type), texts)


@arrow_udf(StringType())
def _clean(texts: pa.Array, tag: pa.Array) -> pa.Array:
    return clean_texts(texts, tag[0].as_py()) if len(texts) else texts


def clean_text(text: Column) -> Column:
    """Decode character references once, blank out markup and bracket tokens, collapse white space."""
    return _clean(text, F.lit(TAG))


def clean_text_and_phrases(text: Column, groups: tuple[tuple[str, ...], ...]) -> Column:
    """A struct of `clean_text` and of the phrases `found` in it, so that a text is sent to Python once."""
    kind = StructType([StructField("clean_text", StringType()), StructField("found", ArrayType(BooleanType()))])

    @arrow_udf(kind)
    def clean_and_find(texts: pa.Array) -> pa.Array:
        clean = clean_texts(texts)
        return pa.StructArray.from_arrays([clean, find_phrases(clean, groups)], ["clean_text", "found"])

    return clean_and_find(text)
