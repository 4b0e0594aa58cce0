"""Instruction pairs from product profiles: context, bands, template variants, answers.

All three pair types are built as struct columns of the same row and expanded with
`inline`, so the profile table is scanned once and no union is needed. Templates are
compiled to `concat` expressions; nothing here leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import BOS, DEFAULT, EOT, END_HEADER, PAIR_SYSTEM_PROMPT, START_HEADER, BuildConfig
from ..functions import templates as tpl
from ..functions.hashing import md5_mod
from ..functions.text import (capitalize, clean_words, strip_ws, truncate_word_array,
                              truncate_words)

PAIR_OUT = ("instruction", "input", "output", "type", "skin_type", "problem", "budget",
            "product_id")
QUOTE_LENGTHS = (30, 35, 40)


def rating_text(avg: Column, default: float = 3.0) -> Column:
    """One-decimal rating as text, rounding the exact binary value half-even (null or 0 is
    the default)."""
    a = F.when(avg.isNull() | (avg == 0), F.lit(default)).otherwise(avg)
    return F.format_number(a, 1)


def product_context(profiles: DataFrame, cfg: BuildConfig = DEFAULT) -> DataFrame:
    """The values every answer quotes; products without an id or a title are skipped."""
    pid, title = F.col("product_id"), F.col("title")
    price = F.col("price_raw")
    shown = F.when(price.isNotNull() & ~strip_ws(price).isin("", "None", "nan"), price)
    return (profiles
            .where(pid.isNotNull() & (pid != "") & title.isNotNull() & (title != ""))
            .withColumns({
                "short_title": F.substring(strip_ws(title), 1, cfg.title_chars),
                "rating_text": rating_text(F.col("avg_rating"), cfg.default_rating),
                "price_shown": shown,
                "skin_label": F.coalesce(F.concat(F.translate("skin_type", "_", " "), F.lit(" skin")),
                                         F.lit("all skin")),
                "problem": F.coalesce(F.translate("concern", "_", " "), F.lit("general skincare")),
            })
            .withColumn("rating", F.col("rating_text").cast("double")))


CONTEXT_COLUMNS = ("product_id", "short_title", "rating", "price_shown", "skin_label", "problem",
                   "top_pos", "top_neg")


def band_expr(rating: Column) -> Column:
    return (F.when(rating >= 4.0, "positive").when(rating >= 3.0, "mixed")
            .otherwise("negative"))


def classify_sentiment(context: DataFrame) -> DataFrame:
    return context.withColumn("band", band_expr(F.col("rating")))


def pick_templates(context: DataFrame, cfg: BuildConfig = DEFAULT) -> DataFrame:
    """Variant = MD5(product_id + salt) mod the number of variants of that type."""
    t = cfg.templates
    pid = F.col("product_id")
    return context.withColumns({
        "rec_variant": md5_mod(F.concat(pid, F.lit(cfg.rec_salt)), len(t.rec_questions)),
        "sum_variant": md5_mod(F.concat(pid, F.lit(cfg.sum_salt)), len(t.sum_questions)),
        "spec_variant": md5_mod(F.concat(pid, F.lit(cfg.spec_salt)), len(t.spec_questions)),
    })


def truncate_quotes(df: DataFrame, col: str = "clean_text",
                    lengths: tuple[int, ...] = QUOTE_LENGTHS) -> DataFrame:
    return df.withColumns({f"q{n}": truncate_words(F.col(col), n) for n in lengths})


def _slot_columns(ctx: DataFrame, cfg: BuildConfig) -> DataFrame:
    """Materialize the slot values as columns once, so each template refers to them by name
    instead of repeating their expressions (which keeps the generated code small)."""
    band = F.col("band")
    base = {
        "title": F.col("short_title"), "skin": F.col("skin_label"), "problem": F.col("problem"),
        "rating": F.col("rating_text"), "count": F.col("review_count").cast("string"),
        "verified_pct": F.col("verified_pct").cast("string"),
        "pos_pct": F.col("pos_pct_rounded").cast("string"),
        "price": F.col("price_shown"), "pos": F.col("top_pos"), "neg": F.col("top_neg"),
    }
    # quotes are clean text, so their words are a split on single spaces, taken once per
    # quote for all lengths (expressions inside `when` branches are not shared by Spark)
    ctx = ctx.withColumns({"__w_pos": clean_words("top_pos"), "__w_neg": clean_words("top_neg")})
    quotes = {}
    for n in QUOTE_LENGTHS:
        quotes[f"pos{n}"] = F.when(F.col("top_pos").isNotNull(), truncate_word_array(F.col("__w_pos"), n))
        quotes[f"neg{n}"] = F.when(F.col("top_neg").isNotNull(), truncate_word_array(F.col("__w_neg"), n))
    reason = caution = verdict = None
    for name, r, c, v in cfg.templates.bands:
        rr, cc = tpl.fill(r, base), tpl.fill(c, base)
        if reason is None:
            reason, caution, verdict = (F.when(band == name, rr), F.when(band == name, cc),
                                        F.when(band == name, F.lit(v)))
        else:
            reason, caution, verdict = (reason.when(band == name, rr), caution.when(band == name, cc),
                                        verdict.when(band == name, F.lit(v)))
    cols = {f"__s_{k}": v for k, v in quotes.items()}
    cols.update({"__s_reason": reason, "__s_caution": caution, "__s_verdict": verdict})
    ctx = ctx.withColumns(cols)
    # column names are case-insensitive, so the capitalized forms get their own names
    return ctx.withColumns({"__s_cap_reason": capitalize(F.col("__s_reason")),
                            "__s_cap_caution": capitalize(F.col("__s_caution"))}
                           ).drop("__w_pos", "__w_neg")


def _slots(cfg: BuildConfig) -> dict[str, Column]:
    """Slot name -> column of a frame prepared by `_slot_columns`."""
    slots: dict[str, Column] = {
        "title": F.col("short_title"), "skin": F.col("skin_label"), "problem": F.col("problem"),
        "rating": F.col("rating_text"), "count": F.col("review_count").cast("string"),
        "verified_pct": F.col("verified_pct").cast("string"),
        "pos_pct": F.col("pos_pct_rounded").cast("string"),
        "price": F.col("price_shown"), "pos": F.col("top_pos"), "neg": F.col("top_neg"),
    }
    for k in [f"{p}{n}" for n in QUOTE_LENGTHS for p in ("pos", "neg")] + [
            "reason", "caution", "verdict"]:
        slots[k] = F.col(f"__s_{k}")
    slots["Reason"], slots["Caution"] = F.col("__s_cap_reason"), F.col("__s_cap_caution")
    return slots


def _by_band(layouts: dict[str, tuple[str, ...]], slots: dict[str, Column]) -> Column:
    band = F.col("band")
    expr = None
    for name, pieces in layouts.items():
        body = tpl.render(pieces, slots)
        expr = F.when(band == name, body) if expr is None else expr.when(band == name, body)
    return strip_ws(expr)


def _pair(instruction: Column, output: Column, kind: str) -> Column:
    return F.struct(instruction.alias("instruction"), F.lit("").alias("input"),
                    output.alias("output"), F.lit(kind).alias("type"),
                    F.col("skin_type").alias("skin_type"), F.col("problem").alias("problem"),
                    F.coalesce(F.col("budget_tier"), F.lit("unknown")).alias("budget"),
                    F.col("product_id").alias("product_id"))


def pair_structs(ctx: DataFrame, cfg: BuildConfig = DEFAULT) -> dict[str, Column]:
    """The three pair structs of a context row (band and variants already attached)."""
    t = cfg.templates
    s = _slots(cfg)
    rec = _pair(tpl.choose(F.col("rec_variant"), t.rec_questions, s),
                _by_band({"positive": t.rec_positive, "mixed": t.rec_mixed,
                          "negative": t.rec_negative}, s), "user_aware_recommendation")
    summary = _pair(tpl.choose(F.col("sum_variant"), t.sum_questions, s),
                    strip_ws(tpl.render(t.summary, s)), "reasoned_sentiment_summary")
    spec = _pair(tpl.choose(F.col("spec_variant"), t.spec_questions, s),
                 _by_band({"positive": t.spec_positive, "mixed": t.spec_mixed,
                           "negative": t.spec_negative}, s), "specific_reasoned_qa")
    has_quote = F.col("top_pos").isNotNull() | F.col("top_neg").isNotNull()
    return {"rec": rec, "summary": F.when(has_quote, summary), "spec": spec}


def prepared_context(profiles: DataFrame, cfg: BuildConfig = DEFAULT) -> DataFrame:
    ctx = pick_templates(classify_sentiment(product_context(profiles, cfg)), cfg)
    return _slot_columns(ctx, cfg)


def _one_type(profiles: DataFrame, key: str, cfg: BuildConfig) -> DataFrame:
    ctx = prepared_context(profiles, cfg)
    p = pair_structs(ctx, cfg)[key]
    return ctx.select(p.alias("p")).where(F.col("p").isNotNull()).select("p.*")


def recommendation_pairs(profiles: DataFrame, cfg: BuildConfig = DEFAULT) -> DataFrame:
    return _one_type(profiles, "rec", cfg)


def summary_pairs(profiles: DataFrame, cfg: BuildConfig = DEFAULT) -> DataFrame:
    return _one_type(profiles, "summary", cfg)


def specific_qa_pairs(profiles: DataFrame, cfg: BuildConfig = DEFAULT) -> DataFrame:
    return _one_type(profiles, "spec", cfg)


def generate_pairs(profiles: DataFrame, cfg: BuildConfig = DEFAULT) -> DataFrame:
    """Two or three pairs per product; pairs with an empty question or answer are dropped."""
    ctx = prepared_context(profiles, cfg)
    p = pair_structs(ctx, cfg)
    rows = ctx.select(F.inline(F.array_compact(F.array(p["rec"], p["summary"], p["spec"]))))
    ins, out = F.col("instruction"), F.col("output")
    return rows.where(ins.isNotNull() & (ins != "") & out.isNotNull() & (out != ""))


def chat_text(instruction: Column, output: Column | None, system: str) -> Column:
    """Llama 3 chat markup; without an output it ends at an open assistant header."""
    head = F.lit(f"{BOS}{START_HEADER}system{END_HEADER}\n{system}{EOT}\n"
                 f"{START_HEADER}user{END_HEADER}\n")
    mid = F.lit(f"{EOT}\n{START_HEADER}assistant{END_HEADER}\n")
    if output is None:
        return F.concat(head, instruction, mid)
    return F.concat(head, instruction, mid, output, F.lit(EOT))


def render_chat_text(pairs: DataFrame, system: str = PAIR_SYSTEM_PROMPT) -> DataFrame:
    return pairs.withColumn("text", chat_text(F.col("instruction"), F.col("output"), system))
