"""Token-id files of independent zstandard frames, readable document by document.

A file is a sequence of frames with checksums, each holding the ids of whole documents as
little-endian unsigned 32-bit numbers, then two skippable frames: an index of documents, and
the seek table of the zstandard seekable format (compressed size, size and checksum of every
frame), which lies at the very end so that a reader finds it first.
"""

from __future__ import annotations

import os
import struct
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..plans.storage import materialize, scratch_path
from .words import shared_encoder

INDEX_MAGIC, TABLE_MAGIC, SEEKABLE = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
FRAME_BYTES = 1 << 20
DOCUMENT = np.dtype([("doc_id", "<i8"), ("frame", "<u4"), ("first", "<u8"), ("count", "<u8")])
ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])


class TokenFileWriter:
    """Collects documents into frames of about `frame_bytes`; longer ones span several frames."""

    def __init__(self, sink, frame_bytes: int = FRAME_BYTES):
        self.sink, self.frame_bytes = sink, frame_bytes
        self.packer = zstandard.ZstdCompressor(level=3, write_checksum=True)
        self.held: list[bytes] = []
        self.held_bytes, self.tokens = 0, 0
        self.frames: list[tuple[int, int, int]] = []
        self.documents: list[tuple[int, int, int, int]] = []

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        self.documents.append((doc_id, len(self.frames), self.tokens, len(ids)))
        self.tokens += len(ids)
        data = ids.astype("<u4").tobytes()
        for at in range(0, len(data), self.frame_bytes):
            part = data[at:at + self.frame_bytes]
            self.held.append(part)
            self.held_bytes += len(part)
            if self.held_bytes >= self.frame_bytes:
                self._close_frame()

    def _close_frame(self) -> None:
        data = b"".join(self.held)
        packed = self.packer.compress(data)
        self.sink.write(packed)
        self.frames.append((len(packed), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))
        self.held, self.held_bytes = [], 0

    def close(self) -> None:
        if self.held:
            self._close_frame()
        index = self.packer.compress(np.array(self.documents, DOCUMENT).tobytes())
        table = np.array(self.frames, ENTRY).tobytes() + struct.pack("<IBI", len(self.frames), 0x80, SEEKABLE)
        self.sink.write(struct.pack("<II", INDEX_MAGIC, len(index)) + index)
        self.sink.write(struct.pack("<II", TABLE_MAGIC, len(table)) + table)


@dataclass
class TokenFile:
    """Random access to a token file: only the frames of the documents asked for are read."""

    source: pa.NativeFile

    def __post_init__(self):
        size = self.source.size()
        n, _, magic = struct.unpack("<IBI", self.source.read_at(9, size - 9))
        if magic != SEEKABLE:
            raise ValueError("not a seekable zstandard file")
        table = size - 9 - n * ENTRY.itemsize
        self.frames = np.frombuffer(self.source.read_at(n * ENTRY.itemsize, table), ENTRY)
        self.at = np.concatenate([[0], np.cumsum(self.frames["packed"], dtype=np.int64)])
        self.begin = np.concatenate([[0], np.cumsum(self.frames["size"], dtype=np.int64)])
        index = self.source.read_at(table - 8 - int(self.at[-1]) - 8, int(self.at[-1]) + 8)
        self.unpacker = zstandard.ZstdDecompressor()
        self.documents = np.frombuffer(self.unpacker.decompress(index), DOCUMENT)
        self.last: tuple[int, bytes] = (-1, b"")

    def _frame(self, k: int) -> bytes:
        if self.last[0] != k:
            packed = self.source.read_at(int(self.frames["packed"][k]), int(self.at[k]))
            data = self.unpacker.decompress(packed, max_output_size=int(self.frames["size"][k]))
            if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != self.frames["checksum"][k]:
                raise ValueError(f"frame {k} is damaged")
            self.last = k, data
        return self.last[1]

    def read(self, row: int) -> bytes:
        """The ids of the document in that row of the index, as bytes."""
        doc = self.documents[row]
        a, b = 4 * int(doc["first"]), 4 * int(doc["first"] + doc["count"])
        parts, k = [], int(doc["frame"])
        while a < b:
            skip = a - int(self.begin[k])
            part = self._frame(k)[skip:skip + b - a]
            parts.append(part)
            a, k = a + len(part), k + 1
        return b"".join(parts)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize whole documents into token files in ascending id order; returns the manifest.

    Each task writes one file under a name of its own and reports it; only files that the
    manifest (a Parquet table, committed by Spark) lists belong to the result, so a task that
    is lost, repeated or run twice leaves no wrong data behind. `folder` is a URI that pyarrow
    can write and all executors share. Null texts count as empty; a null id sorts first and is
    written as -1.

    Manifest: `path, n_documents, n_tokens, first_token`, the last counting over all files.
    """
    spark = docs.sparkSession

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer, path = shared_encoder(tokenizer), None, ""
        end = np.array([end_id], np.uint32)
        for batch in batches:
            if writer is None and batch.num_rows:
                fs, root = pafs.FileSystem.from_uri(folder)
                fs.create_dir(root, recursive=True)
                path = f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.ids.zst"
                sink = fs.open_output_stream(f"{root}/{path}", compression=None)
                writer = TokenFileWriter(sink)
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1))):
                writer.add(-1 if doc_id is None else doc_id, np.concatenate([ids, end]))
        if writer is not None:
            writer.close()
            sink.close()
            yield pa.record_batch({"part": [TaskContext.get().partitionId()], "path": [f"{folder}/{path}"],
                                   "n_documents": [len(writer.documents)], "n_tokens": [writer.tokens]})

    files = (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
             .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
             .mapInArrow(run, "part long, path string, n_documents long, n_tokens long"))
    files = materialize(files, f"{folder}/manifest-{uuid.uuid4().hex}")
    before = F.sum("n_tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    return files.select("path", "n_documents", "n_tokens", F.coalesce(before, F.lit(0)).alias("first_token"))


def read_token_files(manifest: DataFrame, doc_ids: set[int] | None = None) -> DataFrame:
    """Documents of token files: `doc_id, start, n_tokens, ids`, `start` counting over all files.

    With `doc_ids`, only the frames that hold those documents are read and decompressed.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, first in zip(*(batch.column(i).to_pylist() for i in (0, 1))):
                fs, name = pafs.FileSystem.from_uri(path)
                with fs.open_input_file(name) as source:
                    file = TokenFile(source)
                    wanted = np.arange(len(file.documents))
                    if doc_ids is not None:
                        wanted = wanted[np.isin(file.documents["doc_id"], list(doc_ids))]
                    for at in range(0, len(wanted), 512):
                        rows = wanted[at:at + 512]
                        part = file.documents[rows]
                        yield pa.record_batch({"doc_id": part["doc_id"],
                                               "start": part["first"].astype(np.int64) + first,
                                               "n_tokens": part["count"].astype(np.int64),
                                               "ids": pa.array([file.read(r) for r in rows.tolist()], pa.binary())})

    return (manifest.select("path", "first_token").repartition(max(manifest.count(), 1), "path")
            .mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary"))


def token_file_report(spark: SparkSession, base: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents' token ids to files, read them back, and list every document's
    place, length and checksum."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    manifest = write_token_files(spark.read.parquet(f"{base}/documents.parquet"),
                                 scratch_path(spark, "token-files"), path, end_id=2)
    return read_token_files(manifest).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
