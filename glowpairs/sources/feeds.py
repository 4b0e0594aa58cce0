"""Raw JSON Lines feeds: read with a fixed schema, and judge each line against it.

Files are read with `spark.read.schema(...).json(...)`. Feeds that arrive as a column of
raw lines (a landing table, a message bus) are parsed with `from_json`, which applies
the same rules: a missing field is null, unknown keys are ignored, a value of the wrong
type is null, and a string field holding an array, object or number keeps its JSON text.
A line counts as a record only when, apart from surrounding white space, it is exactly
one JSON object; anything else (a truncated line, two objects, trailing text) gives a
row of nulls. Empty and blank lines give no row, as in a JSON Lines file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from ..functions.text import WS
from ..schemas import CATALOG_SCHEMA, REVIEW_SCHEMA


def read_reviews(spark: SparkSession, path: str, fmt: str = "json") -> DataFrame:
    """Scan review files (JSON Lines by default, or Parquet) with the fixed review schema."""
    if fmt == "json":
        return parse_lines(spark.read.text(path), REVIEW_SCHEMA, "value")
    return spark.read.parquet(path).select(*[F.col(f.name).cast(f.dataType) for f in REVIEW_SCHEMA])


def read_catalog(spark: SparkSession, path: str, fmt: str = "json",
                 optional: bool = True) -> DataFrame | None:
    """Scan catalog files with the fixed catalog schema; a missing path gives None if optional."""
    try:
        if fmt == "json":
            df = parse_lines(spark.read.text(path), CATALOG_SCHEMA, "value")
        else:
            df = spark.read.parquet(path).select(
                *[F.col(f.name).cast(f.dataType) for f in CATALOG_SCHEMA])
        df.schema  # resolves the path now, so a missing catalog is detected here
        return df
    except AnalysisException as e:
        missing = "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e)
        if optional and missing:
            return None
        raise


#: What a strict JSON parser accepts, and a field for text that isn't JSON.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "columnNameOfCorruptRecord": "broken"}


def is_one_object(line: Column) -> Column:
    """The line, ignoring surrounding white space, is exactly one JSON object.

    Parsers stop after the first whole value, so text behind it goes unnoticed. Text that
    closes a list early can't close an object early: the line must do in both. An object may
    repeat a key; readers take its last value.
    """
    listed = F.from_json(F.concat(F.lit('{"v":['), line, F.lit("]}")), "v array<string>, broken string", STRICT)
    inside = F.from_json(F.concat(F.lit('{"v":{"w":'), line, F.lit("}}")), "v struct<w:string>, broken string", STRICT)
    whole = listed["broken"].isNull() & inside["broken"].isNull() & (F.size(listed["v"]) == 1)
    return F.coalesce(whole & F.json_object_keys(line).isNotNull(), F.lit(False))


def is_blank(line: Column) -> Column:
    return line.isNull() | (F.regexp_replace(line, f"{WS}+", "") == "")


def parse_lines(lines: DataFrame, schema: T.StructType, line_col: str = "line",
                keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse a column of raw JSON lines under `schema`; blank lines give no row."""
    line = F.col(line_col)
    rec = F.when(is_one_object(line), F.from_json(line, schema))
    return (lines.where(~is_blank(line))
            .select(*keep, rec.alias("__rec"))
            .select(*keep, *[_finite(F.col("__rec").getField(f.name), f).alias(f.name) for f in schema.fields]))


def _finite(value: Column, field: T.StructField) -> Column:
    """Null for the infinities and NaN that the reader makes of strings in a number field."""
    if not isinstance(field.dataType, (T.FloatType, T.DoubleType)):
        return value
    return F.when(~F.isnan(value) & (F.abs(value) < float("inf")), value)


def parse_review_lines(lines: DataFrame, line_col: str = "line",
                       keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    return parse_lines(lines, REVIEW_SCHEMA, line_col, keep)


def parse_catalog_lines(lines: DataFrame, line_col: str = "line",
                        keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    return parse_lines(lines, CATALOG_SCHEMA, line_col, keep)


def judge_lines(lines: DataFrame, schema: T.StructType, line_col: str = "line") -> DataFrame:
    """Add parsed, bad_fields, unknown_fields and ok for each raw line under `schema`.

    A field is bad if it has a value from which the reader can't make one of the field's type.
    """
    line = F.col(line_col)
    parsed = is_one_object(line)
    typed = F.from_json(line, schema)
    given = F.from_json(line, T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields]))
    empty = F.array().cast("array<string>")
    bad = [F.when(given[f.name].isNotNull() & _finite(typed[f.name], f).isNull(), F.array(F.lit(f.name))).otherwise(empty)
           for f in schema.fields]
    names = F.array(*[F.lit(f.name) for f in schema.fields])
    keys = F.coalesce(F.json_object_keys(line), empty)
    # array_except keeps the line order of the keys (a repeated key is listed once)
    unknown = F.array_except(keys, names)
    return (lines
            .withColumn("parsed", parsed)
            .withColumn("bad_fields", F.when(parsed, F.concat(*bad)).otherwise(empty))
            .withColumn("unknown_fields", F.when(parsed, unknown).otherwise(empty))
            .withColumn("ok", F.col("parsed") & (F.size("bad_fields") == 0)))


FEED_SCHEMAS = {"reviews": REVIEW_SCHEMA, "meta": CATALOG_SCHEMA}
VERDICT_COLUMNS = ("line_id", "feed", "parsed", "ok", "bad_fields", "unknown_fields")


def judge_feeds(feed_lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Judge every line of both feeds against its own schema (reviews or meta)."""
    parts = [judge_lines(feed_lines.where(F.col("feed") == feed), schema, line_col)
             for feed, schema in FEED_SCHEMAS.items()]
    return parts[0].unionByName(parts[1])


def validate_feed_lines(feed_lines: DataFrame) -> DataFrame:
    """Whether each line of both feeds parses, its unusable fields and its unknown keys."""
    return judge_feeds(feed_lines).select(*VERDICT_COLUMNS)


def quarantine_report(feed_lines: DataFrame) -> DataFrame:
    """Per feed file: lines read, blank lines (skipped, as a JSON Lines reader skips them),
    good lines, quarantined lines (not blank and not good), the unparsable share of those,
    lines with keys outside the schema, and all unusable fields with their line counts,
    most frequent first and then by name.

    Every line is judged once: it becomes one line row (field null) plus one row per
    unusable field, and a single aggregation per (file, field), combined on the map side,
    counts both. A file holding most of the lines costs one small buffer per task, and each
    file's list holds at most one entry per schema field.
    """
    judged = judge_feeds(feed_lines)
    blank = is_blank(F.col("line"))
    flags = judged.select(
        "feed", "file_name",
        F.explode(F.concat(F.array(F.lit(None).cast("string")), F.col("bad_fields"))).alias("field"),
        blank.alias("blank"), "parsed", "ok", (F.size("unknown_fields") > 0).alias("unknown"))
    line = F.col("field").isNull()
    per_field = flags.groupBy("feed", "file_name", "field").agg(
        F.count_if(line).alias("lines_read"),
        F.count_if(line & F.col("blank")).alias("blank_lines"),
        F.count_if(line & F.col("ok")).alias("lines_ok"),
        F.count_if(line & ~F.col("blank") & ~F.col("ok")).alias("lines_quarantined"),
        F.count_if(line & ~F.col("blank") & ~F.col("parsed")).alias("lines_unparsed"),
        F.count_if(line & F.col("unknown")).alias("lines_with_unknown_keys"),
        F.count_if(~line).alias("lines"))
    counts = ["lines_read", "blank_lines", "lines_ok", "lines_quarantined", "lines_unparsed",
              "lines_with_unknown_keys"]
    bad = F.when(~line, F.struct((-F.col("lines")).alias("k"), "field", "lines"))
    # bounded by the number of schema fields per file
    per_file = per_field.groupBy("feed", "file_name").agg(
        *[F.sum(c).alias(c) for c in counts],
        F.sort_array(F.collect_list(bad)).alias("ranked"))
    return per_file.select(
        "feed", "file_name", *counts,
        F.transform("ranked",
                    lambda e: F.struct(e["field"].alias("field"), e["lines"].alias("lines")))
        .alias("bad_fields"))
