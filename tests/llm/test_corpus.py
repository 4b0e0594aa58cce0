"""Each corpus operator against a plain restatement in Python, on small tables with odd rows."""

import hashlib
import os
import random
import re
import subprocess
import sys
import zlib
from base64 import b32encode
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from glowpairs.llm import exact, langid, packing, pii, pivots, simhash, suffixes, tokenfile, warc, words, wordtable
from glowpairs.llm.components import connected_components
from glowpairs.plans.storage import scratch_path

#: Made up for the tests, like all personal data below: no real person's details.
CARD = "4111 1111 1111 1111"
rng = random.Random(7)
VOCABULARY = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 7))) for _ in range(300)]


def prose(n, seed):
    return " ".join(random.Random(seed).choices(VOCABULARY, k=n))


TEXTS = [None, "", " ", "\n\t", "Hello, World", "hello, world", "HELLO, WORLD É", "hello, world é", "42 !!",
         prose(400, 1), prose(400, 1), prose(400, 1).upper(), prose(90, 2) + "  \n" + prose(60, 3),
         prose(30, 4) + " " + prose(60, 3) + " " + prose(20, 5), prose(5000, 6), "a  b <|endoftext|> c \x00 d",
         "x" * 5000, prose(49, 8), prose(50, 9), "Q " + prose(50, 9)]


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with an extra column under every name that an operator uses inside."""
    rows = [(i, t, "x", 1, None, "y") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, text_sha256 string, node int, spans string, block string")


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def smallest_reachable(nodes, linked):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if label[b] < label[a] and linked(a, b):
                    label[a], changed = label[b], True
    return label


def test_components_of_a_chain_a_star_and_repeats(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, 100 + i) for i in range(30)] + [(5, 4), (7, 7), (300, 300)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 0 for i in range(21)} | {100 + i: 100 for i in range(30)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_exact_duplicates(spark, docs, data_dir):
    fold = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    groups = defaultdict(list)
    for i, t in enumerate(TEXTS):
        groups[fold(t)].append(i)
    want = [(i, max(groups[fold(t)]), len(groups[fold(t)]), i == max(groups[fold(t)]),
             hashlib.sha256(fold(t).encode()).hexdigest()) for i, t in enumerate(TEXTS)]
    for support in (0.001, 0.2):  # all texts settled as frequent ones, and hardly any
        assert rows(exact.exact_duplicates(docs, support=support)) == sorted(want, key=repr)
    assert exact.exact_duplicates(docs.limit(0)).count() == 0
    twice = exact.exact_duplicates(docs.union(docs)).where("doc_id = 9").collect()
    assert [r.group_size for r in twice] == [4, 4]
    path = f"{data_dir}/sf0.01"
    duckdb.sql(f"create or replace view documents as from '{path}/documents.parquet'")
    assert rows(exact.exact_duplicate_report(spark, path)) == sorted(
        duckdb.sql(exact.EXACT_DUPLICATES_SQL).fetchall(), key=repr)


def test_simhash_links(docs):
    import xxhash

    def fingerprint(text):
        parts = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(parts[i:i + 3]) for i in range(max(len(parts) - 2, 1))] if parts else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(t) for i, t in enumerate(TEXTS)}
    label = smallest_reachable(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    found = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert found == {i: (prints[i], label[i]) for i in prints}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("max_bits", [0, 2, 3])
def test_anchors_find_every_link(spark, max_bits):
    random_ = np.random.default_rng(1)
    base = random_.integers(0, 2**63, 40)
    near = [int(x) ^ sum(1 << int(b) for b in random_.choice(63, k, replace=False)) for x in base for k in range(5)]
    nodes = dict(enumerate(sorted(set(near))))
    frame = spark.createDataFrame(list(nodes.items()), "node long, fingerprint long")
    found = dict(connected_components(simhash.fingerprint_links(frame, max_bits)).collect())
    label = smallest_reachable(nodes, lambda a, b: (nodes[a] ^ nodes[b]).bit_count() <= max_bits)
    assert {n: found.get(n, n) for n in nodes} == label


def test_language_of_held_out_documents(spark, docs, data_dir):
    path = f"{data_dir}/sf0.01"
    labels = spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "lang")
    found = langid.language_report(spark, path).where("held_out").join(labels, "doc_id").collect()
    assert len(found) > 100 and sum(r.lang == r.lang_pred for r in found) >= 0.98 * len(found)
    assert all(0 <= r.score <= 1 for r in found)
    nobody = langid.train(docs.withColumn("lang", F.lit(None).cast("string")))
    assert {r.lang_pred for r in langid.identify(docs, nobody).collect()} == {"und"}
    model = langid.train(docs.withColumn("lang", F.lit("made-up")))
    pred = {r.doc_id: r.lang_pred for r in langid.identify(docs, model).collect()}
    assert [i for i, p in pred.items() if p == "und"] == [0, 1, 2, 3, 8]


def test_code_lengths_are_those_of_a_probability():
    text = "abab abac é" * 5
    gram, n = np.unique(langid.grams(langid.symbols(text)), return_counts=True)
    model = langid.LanguageModel.fit(["x"], np.zeros(len(gram), int), gram, n)
    totals = np.exp2(-model.bits.reshape(-1, langid.SYMBOLS)).sum(axis=1)
    assert (totals <= 1.0001).all()  # escapes without exclusion leave a little unused
    assert model.code_lengths("abab") < model.code_lengths("bbcc")


def test_personal_data(spark):
    # Made-up addresses and numbers.
    texts = [f"ö a.b@c.de_x@y.zz, {CARD}, 1.2.3.4.5.6.7.256 +1 (505) 555-1941", None, "", "@ + 1.2.3 4111111111111112",
             "1" * 3000, "a@b " * 500 + "q@r.s", "😀 0001.1.1.255 +12345"]
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def luhn(d):
        return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(d[::-1])) % 10 == 0

    def valid(kind, value):
        d = re.sub(r"\D", "", value)
        return {"email": True, "ip": kind != "ip" or all(int(x) <= 255 for x in value.split(".")),
                "card": 14 <= len(d) <= 19 and luhn(d), "phone": 10 <= len(d) <= 15}[kind]

    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(s.start, s.kind, s.end) for s in r.spans] for r in pii.find_personal_data(frame).collect()}
    for i, t in enumerate(texts):
        assert found[i] == sorted((m.start(), k, m.end()) for k, (kind, p) in enumerate(patterns.items())
                                  for m in re.finditer(p, t or "") if valid(kind, m[0]))


def test_words_that_disclose_a_protected_value(spark):
    # Made up: one nickname appears only beside one address.
    texts = [f"{prose(12, i)} zorblax wrote from zed@mail.example {prose(12, 50 + i)}" for i in range(6)]
    texts += [f"{prose(9, 100 + i)} wrote from {prose(9, 150 + i)}" for i in range(30)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = pii.find_personal_data(frame)
    terms = {(r.doc_id, s.value) for r in found.collect() for s in r.spans if pii.KINDS[s.kind] == "term"}
    assert {t for t in terms if t[1] in ("zorblax", "wrote", "from")} == {(i, "zorblax") for i in range(6)}
    masked = frame.join(found, "doc_id").select("doc_id", pii.mask(F.col("text"), F.col("spans"))).orderBy("doc_id")
    texts_out = [r[1] for r in masked.collect()]
    assert "[TERM] wrote from [EMAIL]" in texts_out[0] and "@" not in texts_out[0] and texts_out[10] == texts[10]
    copies = spark.createDataFrame([(i, texts[0]) for i in range(50)], "doc_id long, text string")
    assert all(len(r.spans) == 1 for r in pii.find_personal_data(copies).collect())


@pytest.mark.parametrize("planted", [1, 2])
def test_names_beside_rare_values_disclose_them_everywhere(spark, planted):
    # Made up: a name beside an address, in one or two documents, and once more without it.
    texts = [f"{prose(60, i)} {prose(60, 500 + i)}" for i in range(200)]
    for i in range(planted):
        texts[i] = f"{prose(60, i)} Quimbel zed@mail.example {prose(60, 500 + i)} quimbel {prose(9, 900 + i)}"
    texts[50] += " QUIMBEL"
    # Two documents share a name and a number, far from each other.
    for i in (100, 101):
        texts[i] = f"{prose(9, i)} Vandrosk {prose(90, 700 + i)} +1 505 555 0142 {prose(30, 800 + i)}"
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.spans for r in pii.find_personal_data(frame).collect()}
    terms = [(i, texts[i][s.start:s.end]) for i in found for s in found[i] if pii.KINDS[s.kind] == "term"]
    want = [(i, w) for i in range(planted) for w in ("Quimbel", "quimbel")] + [(50, "QUIMBEL")]
    assert sorted(terms) == sorted(want + [(100, "Vandrosk"), (101, "Vandrosk")])


def test_packing(docs, tokenizer):
    model = words.load_tokenizer(tokenizer)
    found = packing.pack_documents(docs, tokenizer, end_id=2).collect()
    ids = {i: model.encode(t or "", add_special_tokens=False).ids + [2] for i, t in enumerate(TEXTS)}
    placed, covered = defaultdict(list), Counter()
    for r in found:
        part = ids[r.doc_id][r.start:r.start + r.length]
        assert zlib.crc32(np.array(part, "<u4").tobytes()) == r.ids_crc32
        assert r.piece == 0 or r.length == 1024
        placed[r.sequence_id].append((r.offset, r.length))
        covered[r.doc_id] += r.length
    assert covered == {i: len(x) for i, x in ids.items()}
    for spans in placed.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= 1024
    assert packing.pack_documents(docs.limit(0), tokenizer, end_id=2).count() == 0


def test_best_fit_takes_the_tightest_bin_and_closes_the_fullest():
    bins = packing.BestFit(10, most_open=2)
    assert [bins.place(n) for n in (6, 7, 3, 4)] == [(0, 0), (1, 0), (1, 7), (0, 6)]
    bins = packing.BestFit(10, most_open=2)
    assert [bins.place(n) for n in (9, 8, 7, 1)] == [(0, 0), (1, 0), (2, 0), (1, 8)]


def test_token_files(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    model = words.load_tokenizer(path)
    manifest = tokenfile.write_token_files(docs, scratch_path(spark, "token-files"), path, end_id=2)
    want, at = [], 0
    for i, t in enumerate(TEXTS):
        ids = np.array(model.encode(t or "", add_special_tokens=False).ids + [2], "<u4")
        want.append((i, at, len(ids), ids.tobytes()))
        at += len(ids)
    assert sorted(map(tuple, tokenfile.read_token_files(manifest).collect())) == want
    assert sorted(map(tuple, tokenfile.read_token_files(manifest, {3, 14}).collect())) == [want[3], want[14]]
    empty = tokenfile.write_token_files(docs.limit(0), scratch_path(spark, "token-files"), path, end_id=2)
    assert tokenfile.read_token_files(empty).count() == 0


def test_token_file_reads_only_the_frames_asked_for_and_notices_damage():
    sink = pa.BufferOutputStream()
    writer = tokenfile.TokenFileWriter(sink, frame_bytes=64)
    parts = [np.arange(n, dtype=np.uint32) for n in (3, 0, 100, 5, 40)]
    for i, ids in enumerate(parts):
        writer.add(i, ids)
    writer.close()
    data = bytearray(sink.getvalue().to_pybytes())
    file = tokenfile.TokenFile(pa.BufferReader(bytes(data)))
    assert [file.read(i) for i in range(5)] == [p.tobytes() for p in parts]
    data[12] ^= 255  # inside the first frame
    damaged = tokenfile.TokenFile(pa.BufferReader(bytes(data)))
    assert damaged.read(4) == parts[4].tobytes()
    with pytest.raises(Exception):
        damaged.read(0)


def test_word_table(docs, tokenizer):
    model = words.load_tokenizer(tokenizer)
    encoded = wordtable.encode(docs, tokenizer, block_bytes=4000)
    ids = {i: model.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(TEXTS)}
    assert {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in encoded.collect()} == ids
    decoded = {r.doc_id: r.text for r in wordtable.decode(encoded, tokenizer).collect()}
    assert decoded == {i: model.decode(x, skip_special_tokens=False) for i, x in ids.items()}
    assert wordtable.encode(docs.limit(0), tokenizer).count() == 0


def test_encoding_report_matches_the_tokenizer(spark, docs, tokenizer, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    model = words.load_tokenizer(tokenizer)
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = []
    for i, text in enumerate(TEXTS):
        ids = model.encode(text or "", add_special_tokens=False).ids
        expected.append((i, len(ids), sha(",".join(map(str, ids))), sha(model.decode(ids, skip_special_tokens=False))))
    assert rows(wordtable.encoding_report(spark, str(tmp_path), tokenizer)) == sorted(expected, key=repr)


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_encode_as_the_whole_text(file):
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    parts = ["a", "The", " ", "\n", ".", "'s", "é", "ж", "1", "  ", "\r", "?\n", "　", "<|endoftext|>", "İ", "-", "\x0b"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(3000)]
    want = [e.ids for e in words.load_tokenizer(path).encode_batch(texts, add_special_tokens=False)]
    for most in (50, 10_000):
        assert [x.tolist() for x in words.TextEncoder(path, most).encode(pa.array(texts))] == want


@pytest.mark.parametrize("file, stems", [("byte_bpe_50k.json", 3), ("word_bpe_49k.json", 1)])
def test_words_with_marks_are_encoded_once(file, stems):
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    text = "Serum serum, serum. serum! Serum? serum; Serum: serum"
    encoder = words.TextEncoder(path)
    known = len(encoder.known)
    assert next(encoder.encode(pa.array([text]))).tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert len(encoder.known) - known == stems


def test_shared_encoders_start_no_threads(tokenizer):
    code = """if True:
        import os, sys
        from glowpairs.llm.words import shared_encoder
        threads = len(os.listdir("/proc/self/task"))
        shared_encoder(sys.argv[1]).tokenizer.encode_batch_fast(["serum"] * 1000)
        print(len(os.listdir("/proc/self/task")) - threads)"""
    env = {k: v for k, v in os.environ.items() if k != "TOKENIZERS_PARALLELISM"} | {"PYTHONPATH": os.pathsep.join(sys.path)}
    ran = subprocess.run([sys.executable, "-c", code, tokenizer], env=env, capture_output=True, text=True, check=True)
    assert ran.stdout.strip() == "0"


def test_archives(spark):
    pages = [(i, u, None if t is None else t.encode(), "x") for i, (u, t) in enumerate(
        [("http://a.example/é x", "<p>1</p>"), (None, None), ("http://b.example", ""), ("http://c.example", "<p>1</p>"),
         ("http://d.example", "\r\n\r\nWARC/1.1\r\n"), ("http://e.example", "<p>1</p>"), ("http://f.example", "é" * 90_000)])]
    frame = spark.createDataFrame(pages, "record_id long, uri string, payload binary, refers_to string")
    first = {}
    for i, _, p, _ in pages:
        first.setdefault(p or b"", i)
    content = lambda p: (b32encode(hashlib.sha1(p or b"").digest()).decode(), len(p or b""), p or b"")
    want = {i: (None if first[p or b""] == i else first[p or b""], *content(p)) for i, _, p, _ in pages}
    manifest = warc.write_archives(frame, scratch_path(spark, "archives"))
    again = warc.deduplicate_archives(manifest, scratch_path(spark, "archives"))
    for written in (manifest, again):
        found = warc.resolve_revisits(warc.read_archives(written)).collect()
        assert {r.record_id: (r.refers_to, r.payload_digest, r.payload_bytes, r.payload) for r in found} == want
        assert all((r.record_type == "revisit") == (r.refers_to is not None) for r in found)
    large = warc.read_archives(warc.write_archives(frame, scratch_path(spark, "archives"), min_bytes=1000))
    assert {r.record_type for r in large.collect()} == {"response"}
    assert warc.read_archives(warc.write_archives(frame.limit(0), scratch_path(spark, "archives"))).count() == 0


def test_near_vectors(spark):
    random_ = np.random.default_rng(3)
    base = random_.normal(size=(120, 32))
    near = base[:30] + 0.12 * random_.normal(size=(30, 32))
    group = base[40] + 0.1 * random_.normal(size=(60, 32))
    v = np.concatenate([base, near, group, base[:5]])
    odd = [None, [], [0.0] * 32, [None] + [1.0] * 31, [float("nan")] * 32, [float("inf")] * 32, [1.0, 2.0]]
    frame = spark.createDataFrame([(i, x, "z") for i, x in enumerate(v.tolist() + odd)],
                                  "vec_id long, embedding array<double>, node string")
    unit = v / np.linalg.norm(v, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    label = smallest_reachable(range(len(v)), lambda a, b: linked[a, b])
    for list_rows in (4096, 16):  # whole lists, and lists cut into blocks
        found = {r.vec_id: r for r in pivots.near_vectors(frame, list_rows=list_rows).collect()}
        assert len(found) == len(v) + len(odd)
        n = np.array([found[i].n_links for i in range(len(v))])
        assert (n <= linked.sum(1) - 1).all() and n.sum() >= 0.95 * (linked.sum() - len(v))
        assert np.mean([found[i].component_id == label[i] for i in label]) >= 0.95
        assert all(found[len(v) + k].n_links == 0 and found[len(v) + k].kept for k in range(len(odd)))
    assert pivots.near_vectors(frame.limit(0)).count() == 0


@pytest.mark.parametrize("partitions", [1, 7])
def test_shared_passages(spark, docs, partitions):
    extra = [(100 + i, prose(60, 3) + " " + prose(40, 200 + i)) for i in range(12)] + [(200, prose(60, 77) + " " + prose(60, 77))]
    frame = docs.select("doc_id", "text").union(spark.createDataFrame(extra, "doc_id long, text string"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        found = sorted(tuple(r)[:3] for r in suffixes.shared_passages(frame).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    texts = {i: (t or "").encode().split() for i, t in [*enumerate(TEXTS), *extra]}
    holders = defaultdict(set)
    for i, w in texts.items():
        for s in range(len(w) - 49):
            holders[tuple(w[s:s + 50])].add(i)
    want = []
    for i, w in texts.items():
        for s in range(len(w) - 49):
            if len(holders[tuple(w[s:s + 50])]) > 1:
                if want and want[-1][0] == i and s <= want[-1][2]:
                    want[-1] = (i, want[-1][1], s + 50)
                else:
                    want.append((i, s, s + 50))
    assert found == sorted(want)


def test_pipeline_keeps_clean_documents_and_columns(spark, docs):
    from corpus_pipeline import STAGES
    from glowpairs.plans.storage import materialize
    now = docs.withColumn("lang", F.lit("made-up"))
    kept = []
    for _, stage in STAGES:
        columns = now.columns
        now = materialize(stage(spark, now, ""), scratch_path(spark, "stage"))
        kept.append({r.doc_id for r in now.select("doc_id").collect()})
        if len(kept) < len(STAGES):
            assert now.columns == columns
    assert kept[0] == set(range(len(TEXTS))) - {0, 1, 2, 3, 8}
    assert kept[1] == kept[0] - {4, 9} and kept[4] == kept[3] == kept[2] <= kept[1]


def test_stages_tell_texts_apart_that_share_an_id(spark):
    import corpus_pipeline as pipeline
    a, b, c = (prose(80, seed) for seed in (31, 32, 33))
    # Made up: the address, and rows that repeat ids.
    given = [(1, a), (1, a), (1, b + " zed@mail.example"), (2, "42"), (2, c), (3, c), (None, prose(80, 34)),
             (4, a + " !"), (4, a + "  !")]
    frame = spark.createDataFrame([(i, t, "made-up") for i, t in given], "doc_id long, text string, lang string")

    def after(stage, rows):
        now = frame.where("false").union(spark.createDataFrame([(*r, "made-up") for r in rows], frame.schema))
        return sorted(((r.doc_id, r.text) for r in stage(spark, now, "").collect()), key=repr)

    order = lambda x: sorted(x, key=repr)
    told = after(pipeline.known_language, given)
    assert told == order(x for x in given if x[1] != "42")
    exact = after(pipeline.distinct_texts, told)
    assert exact == order(set(told) - {(2, c)})
    near = after(pipeline.distinct_content, [*exact, (1, a)])
    assert len(near) == len(set(near)) and {(1, a), (1, given[2][1]), (3, c), given[6]} <= set(near)
    clean = after(pipeline.without_personal_data, near)
    assert (1, a) in clean and len(clean) == len(near) and not any("@" in t for _, t in clean)
    assert any(i == 1 and t.endswith("[EMAIL]") for i, t in clean)
    packed = pipeline.packed(spark, spark.createDataFrame(clean, "doc_id long, text string"), "")
    assert packed.where("piece = 0").count() == len(clean)


def test_stages_keep_columns_of_any_name_and_fill_languages(spark, tokenizer):
    import corpus_pipeline as pipeline
    # Made up: the languages, the address and the column names, which are those used inside.
    given = [(i, prose(40, 60 + i), "aa" if i else None, "k", "p", "o") for i in range(4)]
    given.append((9, prose(40, 70) + " zed@mail.example", None, None, "q", None))
    now = spark.createDataFrame(given, "doc_id long, text string, lang string, _key string, _personal string, _others string")
    for _, stage in pipeline.STAGES[:-1]:
        now = stage(spark, now, "")
    want = [(i, t.replace("zed@mail.example", "[EMAIL]"), "aa", *more) for i, t, _, *more in given]
    assert rows(now) == sorted(want, key=repr)
    model = words.load_tokenizer(tokenizer)
    texts = {r.doc_id: r.text for r in now.collect()}
    for r in pipeline.packed(spark, now, "").collect():
        assert np.frombuffer(r.ids, "<u4").tolist() == model.encode(texts[r.doc_id], add_special_tokens=False).ids + [2]


@pytest.mark.parametrize("lang", ["made-up", None])
def test_texts_with_letters_stay_with_or_without_known_languages(spark, lang):
    from corpus_pipeline import known_language
    given = [(1, "é", lang), (2, "42 !!", lang), (3, None, lang), (None, "some words", lang), (4, "some words", lang)]
    frame = spark.createDataFrame(given, "doc_id long, text string, lang string")
    assert rows(known_language(spark, frame, "")) == sorted([given[0], given[3], given[4]], key=repr)
