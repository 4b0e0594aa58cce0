"""BPE encoding through a table of distinct words, and decoding through a table of pieces."""

from __future__ import annotations

import functools
import hashlib
import os
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .words import PieceSplitter, expand, load_tokenizer

BLOCK_BYTES = 48 << 20
PACKED_BYTES = 1 << 20
WORDS_HELD = 1_000_000


@functools.cache
def _shared_tokenizer(path: str) -> Tokenizer:
    """One tokenizer per Python worker: its threads keep their caches after it is dropped."""
    return load_tokenizer(path)


def _slices(packed: pa.ChunkedArray, splitter: PieceSplitter) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    """Distinct words and word numbers of compressed texts, of which few are unpacked at once."""
    reader, texts, size = zstandard.ZstdDecompressor(), [], 0
    for x in packed:
        data = x.as_py()
        texts.append(reader.decompress(data) if data else b"")
        size += len(data or b"")
        if size >= PACKED_BYTES:
            yield from splitter.split(pa.array(texts, pa.large_binary()).cast(pa.large_string()))
            texts, size = [], 0
    yield from splitter.split(pa.array(texts, pa.large_binary()).cast(pa.large_string()))


def _vocabulary(words: list[pa.Array]) -> pa.Array:
    """The distinct words of a block in binary order, so that a word's rank can stand for it."""
    found = pa.chunked_array(words, pa.large_string()).unique()
    return found.take(pc.sort_indices(found))


def _pack(numbers: np.ndarray) -> bytes:
    """Unsigned 32-bit numbers, compressed with all their low bytes first and high bytes last."""
    return zstandard.ZstdCompressor().compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes())


def _unpack(data: bytes) -> np.ndarray:
    flat = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    return np.ascontiguousarray(flat.reshape(4, -1).T).view("<u4").ravel()


def _by_block(held: list[pa.RecordBatch]) -> pa.RecordBatch:
    """One row per block for encoded words: steps between their ranks, then sizes, then ids."""
    table = pa.Table.from_batches(held).sort_by([("block", "ascending"), ("rank", "ascending")]).combine_chunks()
    block, rank = table["block"].to_numpy(), table["rank"].to_numpy()
    edges = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(block)]
    packed = []
    for a, b in zip(edges, edges[1:]):
        ids = table["ids"].slice(a, b - a)
        sizes = pc.binary_length(ids).to_numpy() // 4
        packed.append(_pack(np.concatenate([np.diff(rank[a:b], prepend=0), sizes,
                                            np.frombuffer(b"".join(ids.to_pylist()), "<u4")])))
    return pa.record_batch({"block": pa.array(block[edges[:-1]]), "words": pa.array(np.diff(edges).astype(np.int32)),
                            "packed": pa.array(packed, pa.binary())})


def encode(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
           block_bytes: int = BLOCK_BYTES, then: Callable[[pa.Array, pa.Array], pa.Table] | None = None,
           schema: str = "doc_id long, ids binary") -> DataFrame:
    """Token ids of whole texts, encoding each distinct word of the corpus once.

    Documents are dealt to blocks of about `block_bytes` of text. A block's distinct words go
    to the task that owns each word, which encodes it once for all blocks. The ids come back
    to the blocks with the word's rank in the block's sorted vocabulary, and take the words'
    places in each text, packed by block. So words cross the network once per block, not once per occurrence,
    and a very common word is one row per block. Texts are compressed before they are
    shuffled. The tokenizer file must be readable under that path on every executor.

    Null texts count as empty and have no ids. Repeated rows give repeated results; other
    columns are ignored.

    Returns `doc_id, ids`, little-endian unsigned 32-bit numbers. With `then`, returns instead
    what it makes of some documents' `doc_id` and `ids`, under `schema`. It runs where the ids
    are placed, so that the ids of a whole block are never held or sent at once.
    """
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    blocks = size // block_bytes + 1

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = zstandard.ZstdCompressor()
        for batch in batches:
            packed = [writer.compress(x) if x else None for x in batch.column(2).cast(pa.binary()).to_pylist()]
            yield pa.record_batch({"block": batch.column(0), "doc_id": batch.column(1),
                                   "packed": pa.array(packed, pa.binary())})

    def words(texts: pa.Table) -> pa.Table:
        found = _vocabulary([pieces for pieces, _ in _slices(texts["packed"], PieceSplitter(tokenizer))])
        pa.default_memory_pool().release_unused()  # workers outlive their tasks
        return pa.table({"word": found.cast(pa.string()), "block": pa.repeat(texts["block"][0], len(found)),
                         "rank": pa.array(np.arange(len(found), dtype=np.int32))})

    def encode_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, last, ids, held = _shared_tokenizer(tokenizer), None, b"", []
        for batch in batches:
            found = batch.column(0).dictionary_encode()
            new = found.dictionary.to_pylist()
            coded = [np.array(e.ids, "<u4").tobytes() for e in model.encode_batch_fast(
                new[1:] if new and new[0] == last else new, add_special_tokens=False)]
            if len(coded) < len(new):
                coded.insert(0, ids)
            if new:
                last, ids = new[-1], coded[-1]
            held.append(pa.record_batch({"block": batch.column(1), "rank": batch.column(2),
                                         "ids": pa.array(coded, pa.binary()).take(found.indices)}))
            if sum(map(len, held)) >= WORDS_HELD:
                yield _by_block(held)
                held = []
        if any(map(len, held)):
            yield _by_block(held)

    def place(texts: pa.Table, table: pa.Table) -> pa.Table:
        slices = [(pieces, [code.astype(np.int32) for code in codes])
                  for pieces, codes in _slices(texts["packed"], PieceSplitter(tokenizer))]
        vocabulary = _vocabulary([pieces for pieces, _ in slices])
        parts = [np.split(_unpack(x), [n, 2 * n]) for x, n in zip(table["packed"].to_pylist(), table["words"].to_pylist())]
        ranks, sizes, values = (np.concatenate([np.empty(0, np.uint32), *column]) for column in
                                ([np.cumsum(steps) for steps, _, _ in parts], [x for _, x, _ in parts],
                                 [x for _, _, x in parts]))
        if len(vocabulary) != len(ranks):
            raise ValueError(f"{len(ranks)} encoded words for a block of {len(vocabulary)}")
        order, sizes = np.argsort(ranks), sizes.astype(np.int64)
        starts = (np.cumsum(sizes) - sizes)[order]
        sizes = sizes[order]
        doc_ids, done, out = texts["doc_id"].combine_chunks(), 0, []
        for pieces, codes in slices:
            rows = pc.index_in(pieces, value_set=vocabulary).to_numpy(zero_copy_only=False)
            ids = pa.array([values[expand(rows[code], sizes, starts)].tobytes() for code in codes], pa.binary())
            out.append(finish(doc_ids.slice(done, len(ids)), ids))
            done += len(ids)
        del slices, vocabulary, pieces, codes, rows, ids
        pa.default_memory_pool().release_unused()
        return pa.concat_tables(out)

    finish = then or (lambda doc_id, ids: pa.table({"doc_id": doc_id, "ids": ids}))
    block = F.pmod(F.xxhash64(id_col, text_col), F.lit(blocks))
    dealt = (docs.select(block.alias("block"), F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
             .mapInArrow(pack, "block long, doc_id long, packed binary")
             .repartition("block"))
    table = (dealt.groupBy("block").applyInArrow(words, "word string, block long, rank int")
             .repartition("word").sortWithinPartitions("word")
             .mapInArrow(encode_words, "block long, words int, packed binary"))
    return (dealt.groupBy("block").cogroup(table.groupBy("block"))
            .applyInArrow(place, schema))


class PieceTable:
    """The bytes and the decimal form of every id of a byte-level tokenizer."""

    def __init__(self, path: str):
        model = _shared_tokenizer(path)
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes written as themselves
        byte_of = {chr(b): b for b in plain}
        byte_of |= {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
        special = {i: t.content for i, t in model.get_added_tokens_decoder().items()}
        pieces = [b""] * (max(model.get_vocab().values(), default=-1) + 1)
        for token, i in model.get_vocab().items():
            pieces[i] = special[i].encode() if i in special else bytes(byte_of[c] for c in token)
        self.pieces = pa.array(pieces, pa.large_binary())
        self.decimals = pa.array([b"%d," % i for i in range(len(pieces))], pa.large_binary())

    @staticmethod
    def join(ids: bytes, table: pa.Array) -> bytes:
        """The rows of `table` that the ids name, one after the other."""
        found = table.take(pa.array(np.frombuffer(ids, "<u4")))
        return found.buffers()[2].to_pybytes() if ids else b""

    def text(self, ids: bytes) -> str:
        return self.join(ids, self.pieces).decode("utf-8", "replace")


@functools.cache
def _shared_pieces(path: str) -> PieceTable:
    return PieceTable(path)


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Texts of `encoded(doc_id, ids)`, special tokens included: `doc_id, text`. Null ids give
    an empty text; bytes that are no UTF-8 become replacement characters."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _shared_pieces(tokenizer)
        for batch in batches:
            texts = [table.text(x or b"") for x in batch.column(1).to_pylist()]
            yield pa.record_batch({"doc_id": batch.column(0), "text": pa.array(texts, pa.string())})

    return encoded.select(F.col("doc_id").cast("long"), "ids").mapInArrow(run, "doc_id long, text string")


def encoding_report(spark: SparkSession, base: str, tokenizer: str | None = None) -> DataFrame:
    """Number and digest of each document's token ids, and a digest of the text they decode to."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

    def digest(doc_id: pa.Array, ids: pa.Array) -> pa.Table:
        table, rows = _shared_pieces(path), []
        for x in ids:
            data = x.as_py()
            rows.append((len(data) // 4, hashlib.sha256(table.join(data, table.decimals)[:-1]).hexdigest(),
                         hashlib.sha256(table.text(data).encode()).hexdigest()))
        n_tokens, ids_sha256, decoded_sha256 = zip(*rows) if rows else ((), (), ())
        return pa.table({"doc_id": doc_id, "n_tokens": pa.array(n_tokens, pa.int64()),
                         "ids_sha256": pa.array(ids_sha256, pa.string()),
                         "decoded_sha256": pa.array(decoded_sha256, pa.string())})

    return encode(spark.read.parquet(f"{base}/documents.parquet"), path, then=digest,
                  schema="doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
