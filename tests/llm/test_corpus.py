"""Corpus operators against brute-force versions, exact round trips and odd rows.

All texts, URLs and pages here are made up for the tests.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tagstream.llm import imatch, mixture, neighbours, packing, simhash, token_store, toxicity
from tagstream.llm import url_filter, warc
from tagstream.llm.elias_fano import EliasFano, encode
from tagstream.llm.encoding import WordIds
from tagstream.session import work_dir

TEXTS = [None, "", " \n\t ", "Word", "one two three four", "one two three four", "ÀÉ ß. don't, Stop... <|endoftext|>\tΣΑΣ",
         "x" * 3000, "lorem ipsum dolor " * 900, "Tom's 42nd étude, 东京 a b c \x1c d"]
DOCS = "doc_id bigint, text string, lang string, source string, size string, score string, draw int, code string"


@pytest.fixture(scope="module")
def docs(spark):
    """Nulls, empty, long and repeated texts, a repeated row, and columns named like internal ones."""
    rows = [(i, t, "en" if i % 2 else None, ["a", "b", None][i % 3], "s", "0", 1, "c") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows + [rows[4], (None, "no id here", None, None, None, None, None, None)], DOCS)


@pytest.fixture(scope="module")
def tokenizer_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


def test_word_ids_equal_whole_text_encoding(tokenizer_file):
    words = WordIds(tokenizer_file)
    for text in filter(None, TEXTS):
        ids = words.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(words.encode(text), "<u4").tolist() == ids


@pytest.mark.parametrize("values", [[], [7], [0, 0, 0], [-9, 3, 3, 2**62], [-2**63, 2**63 - 1], list(range(0, 90000, 7))])
def test_elias_fano_round_trip(values):
    coded = EliasFano(encode(np.array(values, np.int64)))
    assert coded.select(np.arange(len(values))).tolist() == values
    assert coded.select(np.arange(len(values))[::-3]).tolist() == values[::-3]


def test_packing_covers_every_token(docs, tokenizer_file):
    rows = packing.pack_documents(docs, tokenizer_file, sequence_length=256).toPandas()
    assert rows.sequence_id.is_unique and (rows.offset == 0).all()
    assert all(n <= 256 and n & (n - 1) == 0 for n in rows.length)
    words = WordIds(tokenizer_file)
    for i in (0, 6, 8):
        own = rows[rows.doc_id == i].sort_values("start")
        assert sum(map(list, own.ids), []) == np.frombuffer(words.encode(TEXTS[i]), "<u4").tolist() + [1]
    assert packing.pack_documents(docs.limit(0), tokenizer_file).count() == 0


def test_pipeline_ends_with_token_ids(spark, docs, tokenizer_file):
    packed = corpus_pipeline.pack_sequences(spark, docs, "")
    rows = packed.withColumn("found", packing.ids_checksum(F.col("ids"))).collect()
    assert {r.doc_id for r in rows} == {None, *range(len(TEXTS))}
    for r in rows:
        assert len(r.ids) == r.length and r.found == r.ids_crc32 == zlib.crc32(np.array(r.ids, "<i4").tobytes())


def test_token_files_round_trip(spark, docs, tokenizer_file):
    folder = work_dir(spark, "tokens")
    manifest = token_store.write_token_files(docs, folder, tokenizer_file)
    rows = token_store.read_token_files(spark, folder, manifest).orderBy("start").collect()
    assert [r.doc_id for r in rows] == [None, 0, 1, 2, 3, 4, 4, 5, 6, 7, 8, 9]
    words, start = WordIds(tokenizer_file), 0
    for r in rows:
        ids = words.encode("no id here" if r.doc_id is None else TEXTS[r.doc_id]) + (1).to_bytes(4, "little")
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids) // 4, zlib.crc32(ids))
        start += r.n_tokens
    empty = token_store.write_token_files(docs.limit(0), folder, tokenizer_file)
    assert token_store.read_token_files(spark, folder, empty).count() == 0


def test_mixture_meets_targets(spark):
    rows = [(i, "w " * (1 + i * 37 % 90), f"s{i % 4}" if i % 4 else None) for i in range(2000)]
    plan = mixture.mix_plan(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).toPandas()
    joined = plan.assign(source=[rows[i][2] for i in plan.doc_id])
    assert (plan.taken % plan["size"] == 0).all() and (plan.taken <= 3 * plan["size"]).all()
    by = joined.groupby("source", dropna=False).agg(target=("target", "first"), taken=("taken", "sum"))
    assert (abs(by.taken - by.target) <= 2).all()
    assert by.target.sum() == pytest.approx(plan["size"].sum())


def test_mixture_odd_rows(docs):
    plan = mixture.mix_plan(docs)
    assert plan.count() == docs.count()
    assert plan.where("doc_id <= 2").agg(F.sum("taken")).first()[0] == 0
    mixed = mixture.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.select(F.sum(mixture.word_count(F.col("text")))).first()[0] == plan.agg(F.sum("taken")).first()[0]
    assert mixture.mix_plan(docs.limit(0)).count() == 0


def test_near_duplicates_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2**63, 30, dtype=np.uint64)
    codes = np.array(sorted({int(c) ^ sum(1 << b for b in set(rng.integers(0, 64, rng.integers(0, 9)).tolist()))
                             for c in centres for _ in range(40)}), np.uint64)
    near = np.bitwise_count(codes[:, None] ^ codes[None, :]) <= 4
    labels = np.arange(len(codes))
    while (new := np.where(near, labels[None, :], len(codes)).min(axis=1)).tolist() != labels.tolist():
        labels = new
    frame = spark.createDataFrame([(int(c),) for c in codes.view(np.int64)], "code bigint")
    for shard_size in (100_000, 20):  # the small one makes shards split across tasks
        links = simhash.near_links(frame, 4, shard_size).collect()
        parent = {int(c): int(c) for c in codes.view(np.int64)}

        def root(x):
            while parent[x] != x:
                x = parent[x]
            return x

        for a, b in links:
            parent[root(a)] = root(b)
        groups = {}
        for c, label in zip(codes.view(np.int64).tolist(), labels.tolist()):
            groups.setdefault(root(c), set()).add(label)
        assert all(len(g) == 1 for g in groups.values()) and len(groups) == len(set(labels.tolist()))


def test_one_document_of_each_group_stays(docs):
    groups = {r.doc_id: r for r in simhash.near_duplicate_groups(docs).collect()}
    assert groups[0].component_id == groups[1].component_id == groups[2].component_id == 0
    assert groups[0].fingerprint == "0" * 16 and groups[5].component_id == 4
    kept = simhash.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == [0, 3, 4, 6, 7, 8, 9]
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_different_texts_under_one_id_are_judged_each_for_itself(spark):
    copied, single, other = (" ".join(f"{w}{i}" for i in range(40)) for w in ("copied", "single", "other"))
    rows = [(1, copied), (5, copied), (5, single), (6, single), (7, other), (7, copied + " " + other), (7, other)]
    kept = simhash.one_of_each_group(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(map(tuple, kept)) == sorted([(1, copied), (5, single), (7, other), (7, copied + " " + other)])


def test_url_rules_and_terms(spark):
    urls = [(1, None), (2, "no scheme"), (3, "http://A.Example.com/en/x?q"), (4, "https://b.net?x=/es/"),
            (5, "http://h.org/xxx/"), (6, "http://h.org/xxxl"), (7, "http://ads-track.org/"), (8, "http://ads.org/ads")]
    rows = url_filter.judge_urls(spark.createDataFrame(urls, "page_id bigint, url string"),
                                 [("com/", "allow"), ("example.com/en/", "block"), ("net/es/", "block")]).collect()
    assert [(r.host, r.path, r.rule) for r in rows[:4]] == [
        ("", "", None), ("", "", None), ("a.example.com", "/en/x", "example.com/en/"), ("b.net", "", None)]
    assert [r.verdict for r in rows] == ["allow", "allow", "block", "allow", "block", "allow", "block", "allow"]


def test_archives_round_trip(spark):
    big = "<p>" + "café " * 400
    pages = spark.createDataFrame([(1, "http://a/", big), (2, None, big), (3, "u\r\nv", "short"), (4, "u", "short"),
                                   (5, "u", None), (6, "u", big), (None, "u", "\r\n\r\n")],
                                  "page_id bigint, url string, html string")
    folder = work_dir(spark, "archives")
    rows = {r.page_id: r for r in warc.read_archives(spark, folder, warc.write_archives(pages, folder)).collect()}
    assert len(rows) == 7
    assert [rows[i].refers_to for i in (1, 2, 3, 4, 5, 6)] == [6, 6, None, None, None, None]
    assert rows[6].payload.decode() == big and rows[1].payload_bytes == len(big.encode())
    assert rows[None].payload == b"\r\n\r\n" and rows[5].payload_bytes == 0


def test_neighbours_are_exact_where_all_parts_are_met(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(60, 5)).round(2)
    x[40:] = x[0]
    rows = [(i, v.tolist(), "a") for i, v in enumerate(x)] + [
        (100, None, "a"), (101, [0.0] * 5, "a"), (102, [float("nan")] * 5, "a"), (103, [1.0], "a")]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, part string")
    found = neighbours.nearest_neighbours(frame, F.col("vec_id") % 10 == 0, k=4).collect()
    for q in range(0, 60, 10):
        away = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
        away[q] = np.inf
        want = np.lexsort((np.arange(60), away))[:4].tolist()
        assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q] == want
    assert neighbours.nearest_neighbours(frame.limit(0), F.lit(True)).count() == 0


def test_fingerprints(spark, docs):
    rng = np.random.default_rng(2)
    texts = [" ".join(f"t{i}" for i in rng.zipf(1.3, 200) % 500) for _ in range(300)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    lexicon = imatch.build_lexicon(frame)
    df = {w: sum(w in set(t.split()) for t in texts) for w in {w for t in texts for w in t.split()}}
    assert set(lexicon.index) == {w for w, n in df.items() if 2 <= n <= 60}
    half = F.substr("text", F.lit(1), F.length("text") * 3 / 4)
    marked = frame.select(imatch.fingerprint_column(frame, F.col("text"), lexicon).alias("a"),
                          imatch.fingerprint_column(frame, half.cast("string"), lexicon).alias("b"))
    assert marked.select(F.avg(imatch.likeness(F.col("a"), F.col("b")))).first()[0] > 0.2
    blank = docs.select(imatch.fingerprint_column(docs, F.col("text"), imatch.build_lexicon(docs)).alias("a"))
    assert blank.where(imatch.likeness(F.col("a"), F.col("a")) == 1).count() == docs.count()


def test_toxicity_on_unseen_texts_and_spellings():
    rng = np.random.default_rng(5)
    plain = [f"{a}{b}" for a in ("lo", "ma", "ti", "re", "so", "wa") for b in ("nen", "rit", "sal", "tom", "ved")]

    def text(toxic, word):
        words = rng.choice(plain, 60).tolist()
        return " ".join(words[:30] + [word] * toxic + words[30:])

    labels = [i % 2 for i in range(400)]
    model = toxicity.fit([text(y, ("grumblek", "zorkface")[i // 2 % 2]) for i, y in enumerate(labels)], labels)
    pulls = toxicity._WordPulls(model)
    score = lambda t: model.probability(np.array([pulls.worst(t)]))[0]
    assert np.mean([(score(text(i % 2, "grumblek")) >= 0.5) == i % 2 for i in range(100)]) >= 0.95
    assert np.mean([score(text(1, "grumbblek")) >= 0.5 for _ in range(50)]) >= 0.8
    assert score(None) == score("") < 0.5
    assert toxicity.fit([], []).probability(np.array([0.0]))[0] < 0.01
