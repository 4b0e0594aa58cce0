"""Archives of made-up pages that repeat ids, and revisits whose original is elsewhere."""

from glowpairs.llm import warc
from glowpairs.plans.storage import scratch_path

SCHEMA = "record_id long, uri string, payload binary"


def contents(manifest):
    records = warc.resolve_revisits(warc.read_archives(manifest)).collect()
    return sorted((r.record_id, r.payload and bytes(r.payload), r.record_type, r.refers_to) for r in records)


def test_records_that_share_an_id_keep_their_payloads(spark):
    pages = spark.createDataFrame(
        [(1, "u:1", b"copy"), (5, "u:5", b"copy"), (5, "u:5", b"only here"), (5, None, b""), (7, "u:7", b"only here"), (7, "u:7", b"only here")], SCHEMA)
    want = [(1, b"copy", "response", None), (5, b"", "response", None), (5, b"copy", "revisit", 1), (5, b"only here", "response", None),
            (7, b"only here", "revisit", 5), (7, b"only here", "revisit", 5)]
    manifest = warc.write_archives(pages, scratch_path(spark, "t-archives"))
    assert contents(manifest) == want
    assert contents(warc.deduplicate_archives(manifest, scratch_path(spark, "t-again"))) == want


def test_a_revisit_without_its_original_stays_a_revisit(spark):
    pages = spark.createDataFrame([(1, "u:1", b"shared"), (2, "u:2", b"shared"), (3, "u:3", b"own")], SCHEMA)
    whole = warc.read_archives(warc.write_archives(pages, scratch_path(spark, "t-archives")))
    columns = ["record_id", "payload_digest", "uri", "payload", "payload_bytes", "refers_to", "refers_to_uri"]
    part = warc._write(whole.where("record_id > 1").select(columns), scratch_path(spark, "t-part"), None)
    for _ in range(2):
        part = warc.deduplicate_archives(part, scratch_path(spark, "t-part"))
        assert contents(part) == [(2, None, "revisit", 1), (3, b"own", "response", None)]
        revisit = warc.read_archives(part).where("record_id = 2").first()
        assert (revisit.payload_bytes, revisit.refers_to_uri) == (6, "u:1")
        assert revisit.payload_digest == whole.where("record_id = 1").first().payload_digest
