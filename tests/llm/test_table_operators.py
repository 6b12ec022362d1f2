"""Similarity groups, shards, archives, neighbours and the pipeline against plain versions."""

import gzip
import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from acctscope.llm import neighbours, ngram_join, queries, shards, warc
from acctscope.llm.shingles import shingle_sets

WORDS = re.compile("[^\x20\x09-\x0d]+")


def shingles(text, n):
    words = WORDS.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[k : k + n]) for k in range(len(words) - n + 1)} if len(words) >= n else {tuple(words)} - {()}


def plain_groups(texts, n, percent):
    sets = {key: shingles(text, n) for key, text in texts.items()}
    group = {key: key for key in texts}

    def root(key):
        while group[key] != key:
            key = group[key]
        return key

    for a in texts:
        for b in texts:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
                low, high = sorted((root(a), root(b)))
                group[high] = low
    return {key: (len(sets[key]), root(key)) for key in texts}


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80)])
def test_similar_texts_match_a_plain_comparison(spark, words, percent):
    draw = np.random.default_rng(5)
    texts = [None, "", " \n", "Hello World", "hello world", "hello", "a b c", "A B C"]
    for _ in range(8):
        base = [f"w{n}" for n in draw.integers(0, 500, 120)]
        for changes in (0, 0, 1, 2, 3, 5, 8, 20):
            copy = list(base)
            for place in draw.integers(0, len(copy), changes):
                copy[place] = "changed"
            texts.append(" ".join(copy))
    texts = {n + 10: text for n, text in enumerate(texts)}
    docs = spark.createDataFrame([(key, text, 0, "x") for key, text in texts.items()], "doc_id bigint, text string, id int, digest string")
    found = {row["doc_id"]: (row["n_shingles"], row["component_id"]) for row in ngram_join.ngram_groups(docs, words, percent).collect()}
    assert found == plain_groups(texts, words, percent)


def test_a_family_larger_than_a_block_is_one_group(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK", 10)
    base = [f"w{n}" for n in range(200)]
    texts = {n: " ".join([*base[:n], "other", *base[n + 1 :]]) for n in range(60)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    assert {row["component_id"] for row in ngram_join.ngram_groups(docs, 3, 90).collect()} == {0}


def test_counts_of_many_fragments_and_stripes_add_up(spark, monkeypatch):
    for name, value in {"BLOCK": 12, "STRIPE": 5, "COLUMNS": 16, "FRAGMENT_GRAMS": 500, "TASK_BYTES": 4000}.items():
        monkeypatch.setattr(ngram_join, name, value)
    draw, texts = np.random.default_rng(3), {}
    base = [f"w{n}" for n in range(150)]
    for n in range(50):
        # some copies link only through others, some not at all
        copy = list(base)
        for place in draw.integers(0, len(copy), n % 7):
            copy[place] = f"other{n}"
        texts[n] = " ".join(copy)
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    found = {row["doc_id"]: (row["n_shingles"], row["component_id"]) for row in ngram_join.ngram_groups(docs, 3, 90).collect()}
    assert found == plain_groups(texts, 3, 90)
    assert len({group for _, group in found.values()}) > 1


def test_similar_texts_of_an_empty_table(spark):
    assert ngram_join.ngram_groups(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_a_partition_with_fewer_words_than_a_shingle(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string").coalesce(1)
    assert [tuple(row) for row in ngram_join.ngram_groups(docs, words=5).collect()] == [(1, 1, 1)]
    for text in ("a", "a b", "a b c", "a b c d"):
        assert shingle_sets([text], 5)[0].tolist() == shingle_sets([text, "more words " * 5], 5)[0].tolist()


def test_shards_are_even_and_keep_copies_together(spark):
    rows = [(n, None if n % 50 == 0 else f"text {n} " * (n % 30 + 1)) for n in range(3000)]
    rows += [(10_000 + n, "the same text in many copies") for n in range(400)]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "doc_id bigint, text string, size int")
    found = shards.assign_shards(docs, 8).collect()
    texts, placed = dict(rows), {}
    for row in found:
        text = (texts[row["doc_id"]] or "").encode()
        assert (row["size"], row["text_crc32"]) == (len(text) + 1, zlib.crc32(text))
        placed.setdefault(row["shard"], []).append(row)
    assert len(found) == len(rows)
    assert all(sorted(row["slot"] for row in own) == list(range(len(own))) for own in placed.values())
    sizes = [sum(row["size"] for row in own) for own in placed.values()]
    assert len(sizes) == 8
    assert max(sizes) <= 1.02 * min(sizes)
    assert len({row["shard"] for row in found if row["doc_id"] >= 10_000}) == 1


def test_copies_larger_than_a_shard_are_cut(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 2000, "same text").otherwise(F.concat(F.lit("own "), F.col("id"))).alias("text"))
    sizes = Counter()
    for row in shards.assign_shards(docs, 8).collect():
        sizes[row["shard"]] += row["size"]
    assert max(sizes.values()) <= 1.05 * min(sizes.values())
    assert shards.assign_shards(docs.where("false"), 8).count() == 0


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    same = "<p>" + "the same page " * 20 + "</p>"
    pages = [(3, "http://b/\r\nX: y", same), (1, "http://a", same), (2, None, None), (4, "http://c", "short"), (5, "http://d", "short"), (6, "http://é", "é" * 60), (7, "", same)]
    folder = str(tmp_path_factory.mktemp("archive") / "out")
    table = spark.createDataFrame([(*page, "x") for page in pages], "page_id bigint, url string, html string, digest string")
    warc.write_warc(table, folder, date="2024-01-01T00:00:00Z")
    return f"{folder}/archives", {page: html for page, _, html in pages}


def test_archive_round_trip(spark, archive):
    folder, pages = archive
    rows = {row["page"]: row for row in warc.read_warc(spark, folder).withColumn("page", warc.page_of("record_id")).collect()}
    assert set(rows) == set(pages)
    assert {page for page, row in rows.items() if row["record_type"] == "revisit"} == {3, 7}
    for page, row in rows.items():
        html = (pages[page] or "").encode()
        assert row["payload_digest"] == f"sha256:{hashlib.sha256(html).hexdigest()}"
        assert row["payload_length"] == len(html)
        if row["record_type"] == "response":
            assert bytes(row["payload"]) == html
        else:
            assert row["refers_to"] == "<urn:page:1>"


def test_header_filters_are_pushed_and_payloads_skipped(spark, archive):
    folder, _ = archive
    revisits = warc.read_warc(spark, folder, payload=False).where("record_type = 'revisit'")
    assert "payload" not in revisits.columns
    assert revisits.count() == 2
    with open(os.path.join(folder, sorted(os.listdir(folder))[0]), "rb") as file:
        data = file.read()

    class Seen:
        """Counts how much of the archive is read."""

        def __init__(self):
            self.at = 0

        def size(self):
            return len(data)

        def seek(self, at):
            self.at = at

        def read(self, size):
            self.at += size
            return data[self.at - size : self.at]

    assert all(payload is None for _, payload in warc.records(Seen(), lambda _: True, False))


def test_archives_of_other_tools_are_read(spark, tmp_path):
    block = b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    (tmp_path / "other.warc.gz").write_bytes(gzip.compress(block) + gzip.compress(block))
    assert [bytes(row["payload"]) for row in warc.read_warc(spark, str(tmp_path)).collect()] == [b"hello"] * 2


def test_files_of_failed_tasks_are_not_read(spark, tmp_path, monkeypatch):
    pages = [(n, f"http://a/{n}", f"<p>page {n}</p>" * 20) for n in range(5)]
    spark.createDataFrame(pages, "page_id bigint, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    write = warc.write_warc

    def write_with_leftovers(table, folder, **named):
        """Adds what a repeated and a lost task leave: a whole second file and a broken one."""
        write(table, folder, **named)
        files = f"{folder.removeprefix('file:')}/archives"
        with open(os.path.join(files, sorted(os.listdir(files))[0]), "rb") as file:
            data = file.read()
        for name, own in (("again", data), ("broken", data[:-20])):
            with open(f"{files}/{name}.warc.gz", "wb") as file:
                file.write(own)

    monkeypatch.setattr(warc, "write_warc", write_with_leftovers)
    assert sorted(row["page_id"] for row in queries.page_archive(spark, str(tmp_path)).collect()) == [0, 1, 2, 3, 4]


def test_an_archive_without_pages_is_read(spark, tmp_path):
    warc.write_warc(spark.createDataFrame([], "page_id bigint, url string, html string"), str(tmp_path / "out"), date="2024-01-01T00:00:00Z")
    assert warc.read_written(spark, str(tmp_path / "out")).count() == 0


def test_neighbours_match_an_exhaustive_search(spark):
    draw = np.random.default_rng(2)
    rows = [(n, [float(x) for x in np.float32(draw.normal(size=16))]) for n in range(1500)]
    rows += [(2000 + n, rows[50][1]) for n in range(8)]
    odd = [(3000, None), (3050, [0.0] * 16), (3100, [float("nan")] * 16), (3150, [None, *[1.0] * 15]), (3200, [float("inf")] * 16), (3250, [1.0])]
    table = spark.createDataFrame([(*row, 1) for row in rows + odd], "vec_id bigint, embedding array<float>, rank int")
    found = {}
    for row in neighbours.nearest(table, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(row["query_id"], []).append((row["vec_id"], row["score"]))
    ids, vectors = np.array([row[0] for row in rows]), np.array([row[1] for row in rows])
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    assert set(found) == {key for key in ids.tolist() if key % 50 == 0}
    for query, own in found.items():
        scores = units @ units[np.flatnonzero(ids == query)[0]]
        others = [(-round(score, 12), key) for score, key in zip(scores, ids.tolist(), strict=True) if key != query]
        best = [key for _, key in sorted(others)[:5]]
        hits += len(set(best) & {key for key, _ in own})
        assert all(abs(score - scores[np.flatnonzero(ids == key)[0]]) < 1e-12 for key, score in own)
    assert hits >= 0.9 * 5 * len(found)
    assert [key for key, _ in found[50]] == [2000, 2001, 2002, 2003, 2004]


def test_neighbours_of_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [-1.0, 0.0])], "vec_id bigint, embedding array<double>")
    assert [row["vec_id"] for row in neighbours.nearest(table, F.col("vec_id") == 0).orderBy("rank").collect()] == [1, 2]
    assert neighbours.nearest(table.where("false"), F.lit(True)).count() == 0


def test_pipeline_keeps_clean_documents_once(spark, tmp_path):
    import corpus_pipeline

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        before = docs.count()
        stage(spark, docs, folder).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        if name != "packing":
            assert docs.columns == columns
            assert 0.7 * before <= docs.count() <= before
    assert docs.where("length > 2048 or offset + length > 2048").count() == 0


def test_unlabelled_documents_pass_the_language_stage(spark):
    import corpus_pipeline

    # texts made up for this test
    texts = ["A walk along the river.", "Ein Weg am Fluss.", "日本語", "123 !?", "", None]
    docs = spark.createDataFrame([(n, text, None) for n, text in enumerate(texts)], "doc_id bigint, text string, lang string")
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(row["doc_id"] for row in kept.collect()) == [0, 1, 2]


def test_near_duplicates_are_removed_by_row(spark):
    import corpus_pipeline

    first, other = (" ".join(f"{name}{n}" for n in range(30)) for name in ("first", "other"))
    # 1 is there three times; 2 is a copy of 1 and also a text of its own
    rows = [(2, first), (1, first), (1, first), (1, first), (2, other), (3, None)]
    kept = corpus_pipeline.without_near_duplicates(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), "")
    assert sorted(kept.collect()) == [(1, first), (2, other), (3, None)]


def test_pipeline_stages_keep_columns_with_clashing_names(spark):
    import corpus_pipeline

    # texts made up for the test: three different ones, the first one twice
    texts = [" ".join(f"{word}{n % 7}" for n in range(40)) for word in ("alpha", "beta", "gamma", "alpha")]
    rows = [(n, text, "en", n, "kept", n * 2, 0.5) for n, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, _row int, _LANG string, _key int, _score double")
    named = corpus_pipeline.known_language(spark, docs, "")
    assert named.columns == docs.columns and sorted(map(tuple, named.collect())) == rows
    once = corpus_pipeline.without_near_duplicates(spark, docs, "")
    assert once.columns == docs.columns and sorted(map(tuple, once.collect())) == rows[:3]


def test_repeated_keys_do_not_multiply_the_training_sample(spark):
    from acctscope.llm import languages

    # made-up texts under one key: 60 rows would otherwise meet 60 draws each
    rows = [(1, "der Hund und die Katze " * 3, "de"), (1, "the dog and the cat " * 3, "en")] * 30 + [(2, "½ ² Ⅷ ①", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    network = languages.train_languages(docs, texts=20)
    assert network.languages == ["de", "en"]
    found = {row["text"]: row["lang_pred"] for row in languages.predict_languages(docs, network).collect()}
    assert found[rows[0][1]] == "de" and found[rows[1][1]] == "en" and found[rows[-1][1]] == "und"
