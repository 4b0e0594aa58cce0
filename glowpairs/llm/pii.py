"""Personal data: patterns, and words that give a protected value away.

Everything here is built from Spark's own functions, so it runs inside the JVM.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.storage import materialize, scratch_path

#: Kinds in the order in which spans that start together are listed. The look-behinds and
#: possessive repeats change no match; they keep long runs of letters or digits linear.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9]++(?:[ -][0-9]++)*+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "term"]
#: A run of letters with no letter or digit beside it.
WORD = r"(?<![\p{L}\p{N}])\p{L}{2,}+(?![\p{L}\p{N}])"
BLOCK = 1024
SPAN = "array<struct<start:int,kind:int,end:int,value:string>>"


def _luhn(digits: Column) -> Column:
    def value(i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, digit).when(digit > 4, 2 * digit - 9).otherwise(2 * digit)

    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda s, i: s + value(i))
    return total % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        part = lambda x: F.regexp_replace(x, "^0+(?=.)", "")
        return F.forall(F.split(value, r"\."), lambda x: (F.length(part(x)) <= 3)
                        & (F.lpad(part(x), 3, "0") <= "255"))
    if kind == "card":
        return F.when(F.length(digits).between(14, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)`, with the value computed once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each number combined with all before it, in n log n steps.

    Every pass reaches twice as far back as the one before. Growing an array step by step would
    copy it each time, which takes hours for a log file with a hundred thousand addresses.
    """
    passes = F.ceil(F.log2(F.greatest(F.size(values), F.lit(1)))).cast("int")
    reaches = F.transform(F.sequence(F.lit(0), passes), lambda k: F.pow(F.lit(2.0), k).cast("int"))
    return F.aggregate(reaches, values, lambda so_far, reach: F.transform(
        so_far, lambda x, i: combine(x, F.coalesce(F.get(so_far, i - reach), F.lit(0)))))


def _sums(values: Column) -> Column:
    return _running(values, lambda x, earlier: x + earlier)


def find_all(text: Column, pattern: Column, kind: int) -> Column:
    """Spans of all matches, in code points: the text between matches gives the positions."""
    pairs = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0)),
                       lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value")))
    sizes = lambda p: F.transform(p, lambda x: x["gap"] + F.coalesce(F.length(x["value"]), F.lit(0)))
    spans = lambda p: F.zip_with(p, _let(sizes(p), _sums), lambda x, end: F.struct(
        (end - F.length(x["value"])).alias("start"), F.lit(kind).alias("kind"), end.alias("end"), x["value"].alias("value")))
    return _let(pairs, lambda p: F.filter(spans(p), lambda s: s["value"].isNotNull()))


def base_spans(text: Column) -> Column:
    """Valid e-mail addresses, IP addresses, card and phone numbers, by place."""
    parts = []
    for k, (kind, pattern) in enumerate(PATTERNS.items()):
        valid = partial(_valid, kind)
        spans = F.filter(find_all(text, F.lit(pattern), k), lambda x: valid(x["value"]))
        likely = {"email": text.contains("@"), "phone": text.contains("+")}.get(kind, text.rlike("[0-9]"))
        parts.append(F.when(likely, spans).otherwise(F.array().cast(SPAN)))
    return F.array_sort(F.concat(*parts))


def _blocks(text: Column) -> Column:
    """The text in blocks of `BLOCK` code points, so that reading a part doesn't start at its beginning."""
    return F.regexp_extract_all(text, F.lit(r"(?s).{1,%d}" % BLOCK), F.lit(0))


def _part(blocks: Column, start: Column, end: Column) -> Column:
    """The text from `start` to before `end`."""
    first = F.floor(start / BLOCK).cast("int")
    # Not `slice`, which copies the whole array first.
    some = F.transform(F.sequence(first, F.floor(F.greatest(start, end) / BLOCK).cast("int")), lambda k: F.get(blocks, k))
    return F.substring(F.array_join(some, ""), start - first * BLOCK + 1, F.greatest(end - start, F.lit(0)))


def _replace(text: Column, spans: Column, label: Callable[[Column, Column], Column]) -> Column:
    """The text with `label(at, span)` for each span; the spans before it end at `at`."""
    def build(blocks: Column, found: Column) -> Column:
        ends = _let(F.transform(found, lambda s: s["end"]), lambda e: _running(e, F.greatest))
        parts = _let(ends, lambda e: F.concat(
            F.transform(found, lambda s, i: _let(F.coalesce(F.get(e, i - 1), F.lit(0)), lambda at: F.concat(
                _part(blocks, at, F.greatest(s["start"], at)), label(at, s)))),
            F.array(_part(blocks, F.element_at(e, -1), F.greatest(F.length(text), F.element_at(e, -1))))))
        return F.array_join(parts, "")

    done = _let(_blocks(text), lambda blocks: _let(spans, lambda found: build(blocks, found)))
    return F.when(F.size(spans) > 0, done).otherwise(text)


def _blank(text: Column, spans: Column) -> Column:
    """The text with spaces in place of its spans, so that all other places stay the same."""
    return _replace(text, spans, lambda at, s: F.repeat(
        F.lit(" "), F.greatest(s["end"] - F.greatest(s["start"], at), F.lit(0))))


def _pieces(text: Column, size: int = 512) -> Column:
    """`at, piece`: the text in pieces of about `size` characters that cut no word."""
    parts = F.regexp_extract_all(text, F.lit(r"(?s).{1,%d}[\p{L}\p{N}]*+" % size), F.lit(0))
    return _let(parts, lambda p: F.zip_with(
        p, _let(F.transform(p, F.length), _sums),
        lambda piece, end: F.struct((end - F.length(piece)).alias("at"), piece.alias("piece"))))


def _outside(terms: Column, spans: Column) -> Column:
    """The terms that overlap no span.

    In the order of term ends and span starts, a term overlaps one of the spans before it if
    the furthest of their ends lies past the term's start.
    """
    def entry(at: str, order: int, reach: Column, s: Column) -> Column:
        return F.struct(s[at].alias("at"), F.lit(order).alias("order"), reach.alias("reach"), s.alias("span"))

    merged = F.array_sort(F.concat(F.transform(terms, lambda t: entry("end", 0, F.lit(0), t)),
                                   F.transform(spans, lambda s: entry("start", 1, s["end"], s))))
    return _let(merged, lambda m: F.transform(
        F.filter(F.zip_with(m, _let(F.transform(m, lambda x: x["reach"]), lambda r: _running(r, F.greatest)),
                            lambda x, reach: F.struct(x["order"].alias("order"), x["span"].alias("span"), reach.alias("reach"))),
                 lambda x: (x["order"] == 0) & (x["reach"] <= x["span"]["start"])),
        lambda x: x["span"]))


def _sketch(words: Column) -> Column:
    """Four smallest hashes of word pairs. Texts that are alike have one of them in common."""
    pairs = F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1)))
    orders = (0, -1, 0x5555555555555555, 0x3333333333333333)
    return F.transform(F.array(pairs), lambda h: F.array(*[
        F.array_min(F.transform(h, lambda x, k=k: x.bitwiseXOR(F.lit(k).cast("long")))) for k in orders]))[0]


def disclosing_words(based: DataFrame, everywhere: DataFrame, min_disclosure: float = 0.5,
                     max_chance: float = 0.25) -> DataFrame:
    """`term`: the words that give away a protected value, by how they occur together.

    `based` has a row per text: `key, length, sketch`, and for texts with protected values
    `near` (the values with the text around them) and `words`. `everywhere` has the number of
    `documents` of each `term`. See `find_personal_data` for the rule.
    """
    spark = based.sparkSession
    # Of texts that are alike, the one with the smallest key counts as evidence.
    firsts = (based.select("key", F.posexplode("sketch").alias("k", "hash"))
              .groupBy("k", "hash").agg(F.min("key").alias("key"))
              .groupBy("key").agg(F.count("*").alias("n")).where("n = 4").select("key", F.lit(1).alias("first")))
    marked = based.select("key", "length").dropDuplicates(["key"]).join(firsts, "key", "left").na.fill(0, ["first"])
    total = marked.agg(F.sum(F.col("length") * F.col("first")).alias("total"))
    holding = materialize(
        based.where("size(near) > 0").dropDuplicates(["key"])
        .select("key", F.explode(F.array_distinct(F.transform("near", lambda n: n["value"]))).alias("value"))
        .join(marked, "key"), scratch_path(spark, "holding"))
    values = holding.groupBy("value").agg(
        F.count("*").alias("holders"), F.greatest(F.sum("first"), F.lit(1)).alias("texts"),
        F.greatest(F.sum(F.col("length") * F.col("first")), F.max("length")).alias("reach"))

    closest = (based.select(F.explode("near").alias("n")).select("n.*")
               .withColumn("t", F.explode(find_all(F.col("around"), F.lit(WORD), 4)))
               .select("value", F.lower("t.value").alias("term"), (F.col("from") + F.col("t.start")).alias("a"),
                       (F.col("from") + F.col("t.end")).alias("b"), "from", "to", "start", "end", "length")
               .where("(a > from or from = 0) and (b < to or to >= length)")
               .groupBy("term", "value")
               .agg(F.min(F.greatest(F.col("start") - F.col("a"), F.col("b") - F.col("end"))).alias("distance")))
    # A value in few documents can't be in half of a common word's, so such pairs aren't made.
    repeated = holding.join(values.where("holders > 1").select("value", "holders"), "value")
    words = (based.where("size(near) > 0").dropDuplicates(["key"])
             .join(repeated.groupBy("key").agg(F.max("holders").alias("most")), "key")
             .select("key", "most", F.explode("words").alias("term")).join(everywhere, "term")
             .where(F.col("documents") * min_disclosure <= F.col("most")).drop("most"))
    together = (words.join(repeated, "key").where(F.col("documents") * min_disclosure <= F.col("holders"))
                .groupBy("term", "value").agg(F.count("*").alias("together"), F.sum("first").alias("evidence")))

    # How many words are at most about as frequent: any of them could have stood there.
    size = F.floor(F.log2("documents"))
    sizes = everywhere.groupBy(size.alias("size")).agg(F.count("*").alias("n"))
    rivals = (sizes.select("size").join(F.broadcast(sizes.select(F.col("size").alias("below"), "n")),
                                        F.col("below") <= F.col("size"))
              .groupBy("size").agg(F.sum("n").alias("rivals")))
    pairs = (closest.join(together, ["term", "value"], "full").na.fill(1, ["together"])
             .join(everywhere, "term").where(F.col("together") >= min_disclosure * F.col("documents"))
             .join(values, "value").withColumn("size", size)
             .join(F.broadcast(rivals), "size").crossJoin(F.broadcast(total))
             .crossJoin(F.broadcast(values.agg(F.count("*").alias("protected")))))
    choices = F.col("documents") - F.col("together") + 1
    anywhere = F.pow(choices * F.col("reach") / F.col("total"), F.greatest(F.coalesce("evidence", F.lit(1)), F.lit(1)))
    beside = choices * 2 * F.col("distance") * F.col("texts") / F.col("total")
    return (pairs.where(F.col("rivals") * F.col("protected") * F.least(anywhere, beside) <= max_chance)
            .select("term").distinct())


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       window: int = 80, min_disclosure: float = 0.5,
                       max_chance: float = 0.25) -> DataFrame:
    """Spans of personal data in each text, and of words that disclose it, wherever they stand.

    The protected values are those that the patterns find. A word discloses one if knowing the
    word makes the value likely: of all documents that have the word, at least `min_disclosure`
    have the value too. Rare words meet that by accident, so the score is smoothed by chance:
    were all words dealt out at random, at most `max_chance` pairs of a protected value and a word
    as rare as this one would share so many texts, or stand so close (within `window` characters).
    So the more there is to meet by accident, the more evidence a word needs: a name beside an
    address is found in a small corpus if both occur once, and in a large one if they share
    several texts. Texts that are alike count once as evidence. Disclosing words
    are reported as kind `term` at each of their places in all texts.

    Document frequencies are counted over all whole texts, one partial count per task. Null
    texts count as empty; rows with a null id are left out; rows that repeat an id each get
    the spans of their own text. Other columns of `docs` are ignored.

    Returns `doc_id, spans`, the spans ordered by place with `start` and `end` in code points.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    texts = texts.where("doc_id is not null").select(F.struct("doc_id", F.xxhash64("text").alias("digest")).alias("key"), "text")
    once = lambda df, name, column: df.withColumn(name, F.explode(F.array(column)))
    lowered = lambda words: F.array_distinct(F.transform(words, F.lower))
    found = once(texts, "spans", base_spans(F.col("text")))
    found = once(found, "rest", F.when(F.size("spans") > 0, _blank(F.col("text"), F.col("spans"))).otherwise(F.col("text")))
    found = once(found, "all", F.regexp_extract_all("rest", F.lit(WORD), F.lit(0)))
    found = once(found, "blocks", F.when(F.size("spans") > 0, _blocks(F.col("rest"))))
    length = F.length("text")
    near = F.transform("spans", lambda s: F.struct(
        F.lower(s["value"]).alias("value"), s["start"].alias("start"), s["end"].alias("end"),
        F.greatest(s["start"] - window, F.lit(0)).alias("from"), (s["end"] + window).alias("to"), length.alias("length"),
        _part(F.col("blocks"), F.greatest(s["start"] - window, F.lit(0)), s["end"] + window).alias("around")))
    based = materialize(
        found.select("key", "spans", length.alias("length"), _sketch(F.col("all")).alias("sketch"), near.alias("near"),
                     F.when(F.size("spans") > 0, lowered(F.col("all"))).alias("words")),
        scratch_path(spark, "personal-data"))
    everywhere = materialize(
        found.select(F.explode(lowered(F.col("all"))).alias("term")).groupBy("term").agg(F.count("*").alias("documents")),
        scratch_path(spark, "words"))
    telling = materialize(disclosing_words(based, everywhere, min_disclosure, max_chance), scratch_path(spark, "disclosing"))

    # Words leave their texts with their places, so that no text is shuffled.
    placed = (texts.select("key", F.explode(_pieces(F.col("text"))).alias("p"))
              .select("key", F.col("p.at").alias("at"), F.explode(find_all(F.col("p.piece"), F.lit(WORD), 4)).alias("t"))
              .select("key", F.lower("t.value").alias("term"), (F.col("at") + F.col("t.start")).alias("start"),
                      (F.col("at") + F.col("t.end")).alias("end")))
    extra = (placed.join(telling, "term", "left_semi")
             .select("key", F.struct("start", F.lit(4).alias("kind"), "end", F.col("term").alias("value")).alias("span"))
             .groupBy("key").agg(F.collect_set("span").alias("terms")))
    both = F.array_sort(F.concat("spans", _outside(F.col("terms"), F.col("spans"))))
    return based.select("key", "spans").join(extra, "key", "left").select(
        "key.doc_id", F.when(F.col("terms").isNull(), F.col("spans")).otherwise(both).alias("spans"))


def mask(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; overlaps are masked once."""
    label = lambda kind: F.element_at(F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS]), kind + 1)
    return _replace(text, spans, lambda at, s: F.when(s["start"] >= at, label(s["kind"])).otherwise(""))


def _listed(spans: Column) -> Column:
    kind = lambda k: F.element_at(F.array(*map(F.lit, KINDS)), k + 1)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kind(s["kind"]), s["start"], s["end"])), ",")


def personal_data_report(spark: SparkSession, base: str) -> DataFrame:
    """Per document: counts of each kind of personal data, a digest of the pattern matches,
    and all spans as `kind:start:end`."""
    found = find_personal_data(spark.read.parquet(f"{base}/documents.parquet"))
    n = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long")
    return found.select(
        "doc_id", *[n(k).alias(f"n_{kind}") for k, kind in enumerate(PATTERNS)],
        F.sha2(_listed(F.filter("spans", lambda s: s["kind"] < len(PATTERNS))), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"))
