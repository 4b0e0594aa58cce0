"""Lexicon tagging of clean review text by lower-cased substring match (no word boundaries).

All lexicons are looked up in one go, and the labels are then read off the groups that were found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import COMPLAINT_PHRASES, CONCERN_LEXICON, SKIN_LEXICON
from ..functions.phrases import found_name, phrases_found

FOUND = "__found"


def phrase_groups(*lexicons, blocklist=()) -> tuple[tuple[str, ...], ...]:
    """The phrases of every label of the lexicons, and the blocklist last if there is one."""
    return (*(tuple(phrases) for lexicon in lexicons for _, phrases in lexicon), *([tuple(blocklist)] if blocklist else []))


def _with_found(df: DataFrame, groups, col: str = "clean_text") -> DataFrame:
    """Add what the text holds of the groups, or take it from the column that the cleaning left."""
    if found_name(groups) in df.columns:
        return df.withColumnRenamed(found_name(groups), FOUND)
    return df.withColumn(FOUND, phrases_found(F.col(col), groups))


def _skin_types(lexicon) -> Column:
    """Every label whose group was found, once each, in lexicon order; null if none."""
    empty = F.array().cast("array<string>")
    labels = F.concat(empty, *[F.when(F.col(FOUND)[i], F.array(F.lit(label))).otherwise(empty)
                               for i, (label, _) in enumerate(lexicon)])
    return F.when(F.size(labels) > 0, labels)


def _concern(lexicon, first: int = 0) -> Column:
    """The first label in lexicon order whose group was found; null if none."""
    return F.coalesce(F.lit(None).cast("string"), *[F.when(F.col(FOUND)[first + i], F.lit(label))
                                                    for i, (label, _) in enumerate(lexicon)])


def tag_skin_types(df: DataFrame, lexicon=SKIN_LEXICON, col: str = "clean_text") -> DataFrame:
    return _with_found(df, phrase_groups(lexicon), col).withColumn("skin_types", _skin_types(lexicon)).drop(FOUND)


def tag_concern(df: DataFrame, lexicon=CONCERN_LEXICON, col: str = "clean_text") -> DataFrame:
    return _with_found(df, phrase_groups(lexicon), col).withColumn("concern", _concern(lexicon)).drop(FOUND)


def _blocked_name(blocklist) -> str:
    return found_name((tuple(blocklist),)).replace("found", "blocked")


def tag_reviews(df: DataFrame, skin=SKIN_LEXICON, concern=CONCERN_LEXICON, blocklist=COMPLAINT_PHRASES) -> DataFrame:
    """Add skin_types and concern, and a helper column for `with_blocked` of the same blocklist,
    which the caller's projection drops."""
    blocked = F.coalesce(F.col(FOUND)[len(skin) + len(concern)], F.lit(False)) if blocklist else F.lit(False)
    return _with_found(df, phrase_groups(skin, concern, blocklist=blocklist)).withColumns({
        "skin_types": _skin_types(skin), "concern": _concern(concern, len(skin)),
        _blocked_name(blocklist): blocked}).drop(FOUND)


def with_blocked(df: DataFrame, blocklist=COMPLAINT_PHRASES) -> DataFrame:
    """Add `blocked`: whether the clean text holds a phrase of the blocklist."""
    name = _blocked_name(blocklist)
    if name in df.columns:
        return df.withColumnRenamed(name, "blocked")
    found = phrases_found(F.col("clean_text"), (tuple(blocklist),))[0]
    return df.withColumn("blocked", F.coalesce(found, F.lit(False)))
