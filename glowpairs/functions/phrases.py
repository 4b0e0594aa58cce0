"""Finding many fixed phrases in texts, a batch of texts at a time.

All phrases of a group are one pattern, so a text is read once per group. Spark's own substring
test reads it once per phrase.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, BooleanType


def lower_texts(texts: pa.Array) -> pa.Array:
    lower = pc.ascii_lower(texts)
    other = pc.not_equal(pc.binary_length(texts), pc.utf8_length(texts))
    some = pa.array([t.lower() for t in texts.filter(other).to_pylist()], texts.type)
    return pc.replace_with_mask(lower, other, some)


def find_phrases(texts: pa.Array, groups: tuple[tuple[str, ...], ...]) -> pa.Array:
    """For each text a list that tells of each group whether any of its phrases is a substring of
    the lower-cased text; null for a null text."""
    lower, found = lower_texts(texts), np.zeros((len(texts), len(groups)), bool)
    for i, phrases in enumerate(groups):
        if phrases:
            match = pc.match_substring_regex(lower, "|".join(map(re.escape, phrases)))
            found[:, i] = pc.fill_null(match, False).to_numpy(zero_copy_only=False)
    ends = np.arange(len(texts) + 1, dtype=np.int32) * len(groups)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(found.ravel()), mask=texts.is_null())


def phrases_found(text: Column, groups: tuple[tuple[str, ...], ...]) -> Column:
    """`find_phrases` as a column."""
    @arrow_udf(ArrayType(BooleanType()))
    def find(texts: pa.Array) -> pa.Array:
        return find_phrases(texts, groups)

    return find(text)


def found_name(groups: tuple[tuple[str, ...], ...]) -> str:
    """The column that holds what was found of these very groups."""
    return f"__found_{hashlib.md5(repr(groups).encode()).hexdigest()[:12]}"
