"""Web archives (WARC) in which repeated payloads are stored once.

Archives are written as gzip members, one per record, so any tool for WARC files reads them.
"""

from __future__ import annotations

import gzip
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from hashlib import sha1
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.storage import materialize, scratch_path

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Id and payload digest, so that records which share an id stay apart.
RECORD_ID = "<urn:page:{}:{}>"


def payload_digest(payload: Column) -> Column:
    """Base32 SHA-1 of a binary column: every 5 hex digits are 4 digits in base 32."""
    digest = F.sha1(payload)
    digits = [F.lpad(F.conv(F.substring(digest, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def mark_revisits(records: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Add `payload_digest`, `payload_bytes`, `refers_to` and `refers_to_uri` to records
    (`record_id`, `uri`, `payload`).

    Of records with equal payloads of at least `min_bytes`, the one with the smallest id is the
    original (`refers_to` is null) and the others refer to it. Only headers are shuffled by
    digest, and repeats are counted before that shuffle; payloads then meet their header by
    record id and digest, so a payload that very many records share makes no large group, and
    records that share an id but no payload keep theirs.
    """
    headed = records.select("record_id", "uri", "payload", payload_digest(F.col("payload")).alias("payload_digest"),
                            F.octet_length("payload").cast("long").alias("payload_bytes"))
    headers = headed.where(F.col("payload_bytes") >= min_bytes).select("record_id", "uri", "payload_digest")
    first = (headers.groupBy("payload_digest")
             .agg(F.min(F.struct("record_id", "uri")).alias("first"), F.count("*").alias("n")).where("n > 1"))
    revisits = (headers.join(first, "payload_digest").where("record_id <> first.record_id")
                .select("record_id", "payload_digest", F.col("first.record_id").alias("refers_to"),
                        F.col("first.uri").alias("refers_to_uri")).dropDuplicates(["record_id", "payload_digest"]))
    return headed.join(revisits, ["record_id", "payload_digest"], "left")


def _record(kind: str, fields: dict[str, str | None], block: bytes) -> bytes:
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    data = f"WARC/1.1\r\nWARC-Type: {kind}\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block
    return gzip.compress(data + b"\r\n\r\n", 6, mtime=0)


def write_archives(records: DataFrame, folder: str, min_bytes: int = 0,
                   written_at: datetime | None = None) -> DataFrame:
    """Write records (`record_id long`, `uri string`, `payload binary`) to deduplicated archives.

    Each record gets fresh headers: originals become `response` records with their payload,
    repeats become `revisit` records without it (`mark_revisits`). Null payloads count as
    empty, null URIs are left out of the headers, rows with a null id are not written, and
    other columns are ignored. Rows that repeat an id are all written; those with different payloads
    have record ids of their own.

    Each task writes one file under a name of its own; the manifest that is returned (`path,
    n_records`), a Parquet table committed by Spark, lists the files that count, so lost or
    repeated tasks do no harm. `folder` is a URI that pyarrow can write and all executors share.
    """
    rows = records.where("record_id is not null").select(
        F.col("record_id").cast("long"), "uri", F.coalesce("payload", F.lit(b"")).alias("payload"))
    return _write(mark_revisits(rows, min_bytes), folder, written_at)


def _write(marked: DataFrame, folder: str, written_at: datetime | None) -> DataFrame:
    """Write records with the columns of `mark_revisits`."""
    date = (written_at or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    safe = lambda uri: None if uri is None else quote(uri, safe="%/:?#[]@!$&'()*+,;=~-._")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sink, path, n = None, "", 0
        for batch in batches:
            if sink is None and batch.num_rows:
                fs, root = pafs.FileSystem.from_uri(folder)
                fs.create_dir(root, recursive=True)
                path = f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.gz"
                sink = fs.open_output_stream(f"{root}/{path}", compression=None)
                sink.write(_record("warcinfo", {"WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Date": date,
                                                "WARC-Filename": path, "Content-Type": "application/warc-fields"},
                                   b"format: WARC File Format 1.1\r\n"))
            for i in range(batch.num_rows):
                r = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                again = r["refers_to"] is not None
                http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
                        f"Content-Length: {r['payload_bytes']}\r\n\r\n").encode()
                sink.write(_record("revisit" if again else "response", {
                    "WARC-Record-ID": RECORD_ID.format(r["record_id"], r["payload_digest"]), "WARC-Date": date,
                    "WARC-Target-URI": safe(r["uri"]), "WARC-Payload-Digest": f"sha1:{r['payload_digest']}",
                    "WARC-Refers-To": RECORD_ID.format(r["refers_to"], r["payload_digest"]) if again else None,
                    "WARC-Refers-To-Target-URI": safe(r["refers_to_uri"]) if again else None,
                    "WARC-Profile": PROFILE if again else None,
                    "Content-Type": "application/http; msgtype=response",
                }, http if again else http + r["payload"]))
            n += batch.num_rows
        if sink is not None:
            sink.close()
            yield pa.record_batch({"path": [f"{folder}/{path}"], "n_records": [n]})

    marked = marked.withColumn("payload", F.when(F.col("refers_to").isNull(), F.col("payload")))
    return materialize(marked.mapInArrow(run, "path string, n_records long"), f"{folder}/manifest-{uuid.uuid4().hex}")


def _members(source: pa.NativeFile, chunk: int = 1 << 20) -> Iterator[bytes]:
    """The gzip members of a file, one by one."""
    data = source.read(chunk)
    while data:
        unpack, parts = zlib.decompressobj(31), []
        while not unpack.eof:
            if not data and not (data := source.read(chunk)):
                raise ValueError("an archive ends inside a record")
            parts.append(unpack.decompress(data))
            data = unpack.unused_data
        yield b"".join(parts)
        data = data or source.read(chunk)


def _number(urn: str | None) -> int | None:
    return None if urn is None else int(urn.strip("<>").split(":")[2])


def read_archives(manifest: DataFrame, payload: bool = True) -> DataFrame:
    """The response and revisit records of archives: `record_id, record_type, uri, refers_to,
    refers_to_uri, payload_digest, payload_bytes, payload`.

    Digest and size of a response are taken from its payload; a payload that doesn't match its
    header raises an error. A revisit has those of its own header, and a payload once
    `resolve_revisits` finds its original. Without `payload`, that column is null.
    """
    schema = ("record_id long, record_type string, uri string, refers_to long, refers_to_uri string, "
              "payload_digest string, payload_bytes long, payload binary")
    names = [x.split()[0] for x in schema.split(", ")]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(x, t) for x, t in zip(zip(*rows), kinds)], names=names)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for b in batches for p in b.column(0).to_pylist()):
            fs, name = pafs.FileSystem.from_uri(path)
            rows, held = [], 0
            with fs.open_input_stream(name, compression=None) as source:
                for member in _members(source):
                    head, _, rest = member.partition(b"\r\n\r\n")
                    field = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
                    if field["WARC-Type"] == "warcinfo":
                        continue
                    http, _, body = rest[:int(field["Content-Length"])].partition(b"\r\n\r\n")
                    original = field["WARC-Type"] == "response"
                    digest = field["WARC-Payload-Digest"].removeprefix("sha1:")
                    size = int(http.rpartition(b"Content-Length: ")[2].partition(b"\r\n")[0])
                    if original:
                        digest, size = b32encode(sha1(body).digest()).decode(), len(body)
                        if field["WARC-Payload-Digest"] != f"sha1:{digest}":
                            raise ValueError(f"{field['WARC-Record-ID']} in {path} is damaged")
                    rows.append((_number(field["WARC-Record-ID"]), field["WARC-Type"], field.get("WARC-Target-URI"),
                                 _number(field.get("WARC-Refers-To")), field.get("WARC-Refers-To-Target-URI"),
                                 digest, size, body if payload and original else None))
                    held += len(body) if payload else 1000
                    if held > 8 << 20:
                        yield batch(rows)
                        rows, held = [], 0
            if rows:
                yield batch(rows)

    return manifest.select("path").repartition(max(manifest.count(), 1), "path").mapInArrow(run, schema)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Give revisit records the payload of the response they refer to, null where that is missing."""
    original = ["refers_to", "payload_digest"]
    responses = records.where("record_type = 'response'")
    originals = responses.select(F.col("record_id").alias("refers_to"), "payload_digest", "payload").dropDuplicates(original)
    revisits = records.where("record_type = 'revisit'").drop("payload").join(originals, original, "left")
    return responses.unionByName(revisits)


def deduplicate_archives(manifest: DataFrame, folder: str, min_bytes: int = 0) -> DataFrame:
    """Read archives, resolve their revisits, and write them anew with each payload once.

    A revisit whose original isn't in these archives is written again as it was.
    """
    records = resolve_revisits(read_archives(manifest))
    columns = ["record_id", "payload_digest", "uri", "payload", "payload_bytes", "refers_to", "refers_to_uri"]
    marked = mark_revisits(records.where("payload is not null"), min_bytes).select(columns)
    return _write(marked.unionByName(records.where("payload is null").select(columns)), folder, None)


def archive_report(spark: SparkSession, base: str) -> DataFrame:
    """Write all pages to deduplicated archives, read those back, and list every record."""
    pages = spark.read.parquet(f"{base}/pages.parquet").select(
        F.col("page_id").alias("record_id"), F.col("url").alias("uri"), F.col("html").cast("binary").alias("payload"))
    manifest = write_archives(pages, scratch_path(spark, "archives"))
    records = materialize(read_archives(manifest, payload=False), scratch_path(spark, "records"))
    return resolve_revisits(records).select(F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest",
                                            "record_type", "refers_to")
