"""Spelling variants: words of a corpus that differ by one letter, and the form most people use."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..plans.storage import materialize, scratch_path
from .runs import whole_runs

#: A run of A-Z, a-z and U+00C0 to U+00FF, in UTF-8 with A-Z lower-cased.
LETTERS = rb"(?:[a-z]|\xc3[\x80-\xbf])+"


def count_words(docs: DataFrame, text_col: str = "text", most_held: int = 500_000) -> DataFrame:
    """How often each word occurs in all texts: `word, n`.

    Words are maximal runs of A-Z, a-z and U+00C0 to U+00FF; only A-Z are lower-cased. Each task
    adds up what it has read, at most `most_held` different words at a time, before anything is
    shuffled, so a word that fills a third of the corpus is a few rows. Null texts have no words.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, counts = re.compile(LETTERS).findall, Counter()

        def flush() -> pa.RecordBatch:
            out = pa.record_batch([pa.array(list(counts), pa.binary()).cast(pa.string()),
                                   pa.array(list(counts.values()), pa.int64())], names=["word", "n"])
            counts.clear()
            return out

        for batch in batches:
            for text in batch.column(0).cast(pa.large_binary()):
                if text.is_valid:
                    counts.update(find(text.as_py().lower()))
                if len(counts) > most_held:
                    yield flush()
        yield flush()

    return docs.select(F.col(text_col).alias("text")).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Acceptor:
    """Minimised acceptor of sets of words that share their states.

    `states[i]` holds whether a word may end there, and the next state by letter. States from
    which the same endings are accepted are one state, also across the sets.
    """

    def __init__(self):
        self.states: list[tuple[bool, dict[str, int]]] = []
        self._known: dict[tuple, int] = {}

    def add(self, words: Iterable[str]) -> int:
        """Add a set of words and return the state in which reading one of them starts."""
        path, before = [[False, {}]], ""

        def settle(depth: int) -> None:
            """Number the states beyond a depth, which no later word passes."""
            while len(path) > depth:
                number = self._number(*path.pop())
                path[-1][1][before[len(path) - 1]] = number

        for word in sorted(words):
            shared = 0
            while shared < min(len(word), len(before)) and word[shared] == before[shared]:
                shared += 1
            settle(shared + 1)
            path += [[False, {}] for _ in word[shared:]]
            path[-1][0] = True
            before = word
        settle(1)
        return self._number(*path[0])

    def _number(self, accepts: bool, arcs: dict[str, int]) -> int:
        number = self._known.setdefault((accepts, *arcs.items()), len(self.states))
        if number == len(self.states):
            self.states.append((accepts, arcs))
        return number

    def replaced(self, start: int) -> Iterator[tuple[str, str]]:
        """Pairs of accepted words that differ by one replaced letter, each pair once.

        This walks the composition acceptor - one-edit transducer - acceptor: both copies read
        the same letters, once a different one each, and the same letters again.
        """
        todo = [("", start)]
        while todo:
            read, p = todo.pop()
            arcs = self.states[p][1]
            for x, r in arcs.items():
                todo.append((read + x, r))
                for y, s in arcs.items():
                    if x < y:
                        for rest in self._shared(r, s):
                            yield read + x + rest, read + y + rest

    def inserted(self, start: int, longer: int, at_end: bool) -> Iterator[tuple[str, str]]:
        """Pairs of a word read from `start` and one read from `longer` with one letter more.

        In a run of equal letters, the last one counts as the new letter, so each pair comes
        once. Without `at_end`, no letter is added behind the last one.
        """
        todo = [("", start, longer)]
        while todo:
            read, p, q = todo.pop()
            (ends, arcs), more = self.states[p], self.states[q][1]
            for y, s in more.items():
                if y in arcs:
                    todo.append((read + y, arcs[y], s))
                if ends and at_end and self.states[s][0]:
                    yield read, read + y
                for x, r in self.states[s][1].items():
                    if x != y and x in arcs:
                        for rest in self._shared(arcs[x], r):
                            yield read + x + rest, read + y + x + rest

    def _shared(self, p: int, q: int) -> Iterator[str]:
        """Endings that are accepted from both states."""
        todo = [("", p, q)]
        while todo:
            read, p, q = todo.pop()
            (ends, arcs), (also, others) = self.states[p], self.states[q]
            if ends and also:
                yield read
            todo += [(read + x, r, others[x]) for x, r in arcs.items() if x in others]


def _near_in_group(words: dict[str, int], size: int, start: int, stop: int) -> dict[str, list]:
    """For words that agree but for their letters from `start` to `stop`: number of near words, and
    the count and spelling of the commonest.

    The words have `size` or `size + 1` letters; near ones that both have more than `size` letters
    are left to the group for that size.
    """
    found: dict[str, list] = {}
    inner: tuple[set[str], set[str]] = set(), set()
    for word in words:
        more = len(word) - size
        inner[more].add(word[start:stop + more])
    head, tail = word[:start], word[stop + len(word) - size:]
    acceptor = Acceptor()
    short = acceptor.add(inner[0])
    pairs = [acceptor.replaced(short)]
    if inner[0] and inner[1]:
        pairs.append(acceptor.inserted(short, acceptor.add(inner[1]), at_end=stop == size))
    for some in pairs:
        for a, b in some:
            a, b = head + a + tail, head + b + tail
            for word, other in ((a, b), (b, a)):
                n = words[other]
                best = found.get(word)
                if best is None:
                    found[word] = [1, n, other]
                else:
                    best[0] += 1
                    if (-n, other) < (-best[1], best[2]):
                        best[1:] = n, other
    return found


def _groups(words: DataFrame) -> DataFrame:
    """Each word in the groups in which it may meet near words: `word, n, size, start, stop`.

    Two words with one edit between them agree before or behind the middle. `size` is the length
    of the shorter of them, so a word stands in groups for its own length and for one letter less.
    """
    size, half = F.length("word") - F.col("more"), F.floor(F.col("size") / 2).cast("int")
    return (words.withColumn("more", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn("size", size)
            .withColumn("part", F.explode(F.array(F.struct(F.lit(0).alias("start"), half.alias("stop")),
                                                  F.struct(half.alias("start"), F.col("size").alias("stop")))))
            .select("word", "n", "size", "part.start", "part.stop"))


def _place() -> Column:
    """A number for the group: the letters before `start` and behind `stop` are the same in it."""
    behind = F.col("stop") + F.length("word") - F.col("size")
    return F.xxhash64("size", "start", "stop", F.substring("word", F.lit(1), F.col("start")),
                      F.substring("word", behind + 1, F.length("word")))


def near_words(words: DataFrame, most_words: int = 20_000) -> DataFrame:
    """For words with a near one: how many near words there are, and the commonest of them.

    Words (`word, n`, each word once) are near if one inserted, deleted or replaced letter makes
    one into the other. The vocabulary's minimised acceptor is composed with a transducer that
    makes one edit and with the acceptor again. That composition is searched in parts: words that
    begin or end with the same half lead to one initial state, which one task searches. A part of
    more than `most_words` words is cut in two halves of the letters that may differ, again and
    again; where a single letter may differ, the alphabet bounds a part.

    Returns `word, n_near, form_n, form`; of near words with equal counts, `form` is the first in
    code-point order.
    """
    spark = words.sparkSession

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.string(), pa.int64(), pa.int64(), pa.string()]
        out: list[tuple] = []
        for table in whole_runs(batches, "place"):
            groups: dict[tuple, dict[str, int]] = defaultdict(dict)
            for word, n, size, start, stop in zip(*(table.column(i).to_pylist() for i in range(1, 6))):
                groups[size, start, stop, word[:start], word[stop + len(word) - size:]][word] = n
            for (size, start, stop, *_), group in groups.items():
                if len(group) > 1:
                    out += [(word, *best) for word, best in _near_in_group(group, size, start, stop).items()]
            if len(out) > 50_000:
                yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*out), kinds)], names=names)
                out = []
        if out:
            yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*out), kinds)], names=names)

    names = ["word", "n_near", "form_n", "form"]
    left, ready = _groups(words).withColumn("place", _place()), None
    while True:
        left = materialize(left, scratch_path(spark, "word-groups"))
        crowded = left.groupBy("place", "start", "stop").count().where((F.col("count") > most_words) & (F.col("stop") - F.col("start") > 1))
        crowded = materialize(crowded.select("place"), scratch_path(spark, "crowded-groups"))
        if crowded.isEmpty():
            break
        small = left.join(crowded, "place", "left_anti")
        ready = small if ready is None else ready.unionByName(small)
        half = F.floor((F.col("start") + F.col("stop")) / 2).cast("int")
        left = (left.join(crowded, "place", "left_semi")
                .withColumn("part", F.explode(F.array(F.struct("start", half.alias("stop")), F.struct(half.alias("start"), "stop"))))
                .select("word", "n", "size", "part.start", "part.stop").withColumn("place", _place()))
    ready = left if ready is None else ready.unionByName(left)
    found = (ready.select("place", "word", "n", "size", "start", "stop").repartition("place").sortWithinPartitions("place")
             .mapInArrow(run, "word string, n_near long, form_n long, form string"))
    best = F.min(F.struct((-F.col("form_n")).alias("rank"), "form")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n_near", (-F.col("best.rank")).alias("form_n"), "best.form")


def group_variants(docs: DataFrame, text_col: str = "text", min_letters: int = 5, min_count: int = 3,
                   ratio: int = 2) -> DataFrame:
    """Group the spelling variants among the words of all texts.

    Counted are words (`count_words`) of at least `min_letters` letters that occur at least
    `min_count` times. A word's `form` is the commonest word near it (`near_words`), if that occurs
    `ratio` times as often; `root` is where following forms ends, or the word itself. Words of one
    group have the same root.

    Other columns of `docs` are ignored, repeated rows count as often as they occur, and a table
    without words gives an empty result. Returns `word, form, root, n, n_near, form_n`, one row per
    word; `ratio` has to be 2 or more, which keeps the chains of forms short.
    """
    if ratio < 2:
        raise ValueError("ratio has to be 2 or more")
    spark = docs.sparkSession
    words = count_words(docs, text_col).where((F.length("word") >= min_letters) & (F.col("n") >= min_count))
    words = materialize(words, scratch_path(spark, "vocabulary"))
    usual = F.col("form_n") >= ratio * F.col("n")
    table = materialize(
        words.join(near_words(words), "word", "left")
        .select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                F.when(usual, F.col("form_n")).alias("form_n"), F.when(usual, F.col("form")).alias("form")),
        scratch_path(spark, "near-words"))

    # Each pass doubles the steps taken, and counts at least double from form to form.
    roots = table.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = materialize(roots.join(further, "root", "left")
                            .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
                            scratch_path(spark, "word-roots"))
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return (table.join(roots.select("word", "root"), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
