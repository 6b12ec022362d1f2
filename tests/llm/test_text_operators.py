"""Tokenizers, token files, packing, languages, toxicity and quality on small and odd texts."""

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from acctscope.llm import bpe, languages, packing, quality, token_files, toxicity
from acctscope.llm.units import file_encoder

# texts made up for these tests: ties, blanks, other scripts, controls, special tokens and a long word
TEXTS = [
    "The cat sat on the mat.",
    "The cat sat on the mat.",
    None,
    "",
    "   \n\t  ",
    "it's \"'stuff\"  x\n\n  y\t z   ",
    "a<|endoftext|>b <|endoftext|> ",
    "日本語テキスト é é ½²3 _-_ __init__",
    "\x1c a\x1cb\x00c",
    "😀👩‍👩‍👧 İstanbul ΣΑΣ",
    "x" * 3000,
    "one two three four five six seven eight nine ten " * 400,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(n * 7, text, "clash", n) for n, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, ids string, length int")


def tokenizer(name):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return path, Tokenizer.from_file(path)


def expected(encoder, text):
    return encoder.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_units_give_the_ids_of_the_whole_text(name):
    path, encoder = tokenizer(name)
    texts = [text or "" for text in TEXTS]
    found = [np.frombuffer(ids, "<u4").tolist() for ids in file_encoder(path).encode(texts)]
    assert found == [expected(encoder, text) for text in texts]


def test_segment_tree_encodes_and_decodes_like_the_library(docs):
    path, encoder = tokenizer("byte_bpe_50k.json")
    encoded = bpe.encode_texts(docs, path)
    rows = {row["doc_id"]: row["ids"] for row in encoded.collect()}
    assert rows == {n * 7: expected(encoder, text) for n, text in enumerate(TEXTS)}
    decoded = {row["doc_id"]: row["text"] for row in bpe.decode_ids(encoded, path).collect()}
    assert decoded == {n * 7: text or "" for n, text in enumerate(TEXTS)}
    digests = {row["doc_id"]: row for row in bpe.round_trip_digests(docs, path).collect()}
    for n, text in enumerate(TEXTS):
        ids = expected(encoder, text)
        row = digests[n * 7]
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()


def test_broken_characters_decode_as_the_library_decodes_them():
    path, encoder = tokenizer("byte_bpe_50k.json")
    ids = expected(encoder, "😀é")[:-2]
    assert bpe.merge_table(path).decode(np.array(ids)) == encoder.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 31])
def test_bit_packing_round_trip(bits):
    for count in (0, 1, 8, 1003):
        ids = np.random.default_rng(bits).integers(0, 2**bits, count).astype("<u4")
        packed = token_files.pack(ids, bits)
        assert len(packed) == -(-count // 8) * bits
        assert token_files.unpack(packed, bits, count).tolist() == ids.tolist()


def test_token_files_keep_order_and_every_id(spark, docs, tmp_path):
    path, encoder = tokenizer("byte_bpe_50k.json")
    token_files.write_token_files(docs, str(tmp_path / "ids"), path, end_id=2)
    rows = token_files.read_token_files(spark, str(tmp_path / "ids")).orderBy("doc_id").collect()
    start = 0
    assert [row["doc_id"] for row in rows] == [n * 7 for n in range(len(TEXTS))]
    for row, text in zip(rows, TEXTS, strict=True):
        ids = [*expected(encoder, text), 2]
        assert (row["start"], row["n_tokens"]) == (start, len(ids))
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        start += len(ids)


def test_token_files_of_an_empty_table(spark, docs, tmp_path):
    path, _ = tokenizer("byte_bpe_50k.json")
    token_files.write_token_files(docs.where("false"), str(tmp_path / "none"), path, end_id=2)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_packing_fills_sequences_without_gaps(docs):
    path, encoder = tokenizer("word_bpe_49k.json")
    rows = packing.pack_documents(docs, path, end_id=0, length=64).collect()
    pieces = {}
    for row in rows:
        pieces.setdefault(row["doc_id"], []).append(row)
    for n, text in enumerate(TEXTS):
        ids = [*expected(encoder, text), 0]
        own = sorted(pieces[n * 7], key=lambda row: row["piece"])
        assert [row["start"] for row in own] == list(range(0, len(ids), 64))
        for row in own:
            part = ids[row["start"] : row["start"] + 64]
            assert (row["length"], row["ids_crc32"]) == (len(part), zlib.crc32(np.array(part, "<u4").tobytes()))
    sequences = {}
    for row in rows:
        sequences.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= 64


def test_best_fit_takes_the_tightest_space_and_closes_the_fullest():
    fit = packing.BestFit(10, most=2)
    assert fit.place(6) == (0, 0)
    assert fit.place(7) == (1, 0)
    assert fit.place(3) == (1, 7)
    assert fit.place(5) == (2, 0)
    assert fit.place(8) == (3, 0)  # closes sequence 0, which was the fuller one
    assert fit.place(4) == (2, 5)


WORDS = re.compile("[^\x20\x09-\x0d]+")


def brute_quality(text):
    text = text or ""
    words, lines = WORDS.findall(text), [line for line in text.split("\n") if WORDS.search(line)]
    runs = Counter(tuple(words[n : n + 8]) for n in range(len(words) - 7))
    again = {n + k for n in range(len(words) - 7) if runs[tuple(words[n : n + 8])] > 1 for k in range(8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again)


def test_quality_measures_match_a_plain_count(spark, docs):
    more = ["a b c d e f g h a b c d e f g h x", "l1\nl1\n \n\nl1 \nl1", "#*$ %&|<> \x85 \xa0x", "a " * 50, "a b c d e f g " * 3]
    rows = docs.select("doc_id", "text").unionByName(spark.createDataFrame([(-1 - n, text) for n, text in enumerate(more)], "doc_id bigint, text string"))
    texts = {row["doc_id"]: row["text"] for row in rows.collect()}
    for row in quality.quality_report(rows).collect():
        found = brute_quality(texts[row["doc_id"]])
        assert tuple(row[name] for name in quality.MEASURES) == found
        assert row["base_failed"] == (found[0] < 20 or 100 * found[4] > 30 * found[0])
        assert not (row["base_failed"] and row["kept"])


def test_good_texts_stay_and_junk_goes(spark):
    # texts made up for this test
    good = "In the morning we walked along the river and talked about the books that each of us had read over the long winter."
    bad = [None, "", "too short", good.upper(), " ".join(word + "###" for word in good.split()), "\n".join(["one two three four five"] * 9)]
    rows = spark.createDataFrame([(n, text, "x") for n, text in enumerate([good, good, *bad])], "doc_id bigint, text string, n_words string")
    kept = quality.keep_good(rows)
    assert kept.columns == rows.columns
    assert sorted(row["doc_id"] for row in kept.collect()) == [0, 1]
    assert quality.keep_good(rows.where("false")).count() == 0


def test_language_of_held_out_texts(spark):
    data = f"{os.environ['TEST_DATA_DIR']}/sf0.01/documents.parquet"
    docs = spark.read.parquet(data)
    held_out = languages.held_out_share("doc_id", 3) == 1
    network = languages.train_languages(docs.where(~held_out))
    found = languages.predict_languages(docs.where(held_out), network)
    assert found.columns == [*docs.columns, "lang_pred", "lang_score"]
    right = found.where("lang_score between 0 and 1").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right >= 0.95
    assert network.predict(["", "123 !?", "\n"]) == [(languages.UNKNOWN, 0.0)] * 3


def test_languages_without_labelled_texts(docs):
    network = languages.train_languages(docs.withColumn("lang", F.lit(None).cast("string")))
    assert {row["lang_pred"] for row in languages.predict_languages(docs, network).collect()} == {languages.UNKNOWN}


def test_toxicity_of_held_out_texts(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labelled = docs.join(spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic"), "doc_id")
    held_out = languages.held_out_share("doc_id", 5) == 0
    model = toxicity.train_toxicity(docs, labelled.drop("text").where(~held_out))
    rows = toxicity.score_toxicity(labelled.where(held_out), model).join(labelled, "doc_id").collect()
    toxic, clean = [row for row in rows if row["toxic"]], [row for row in rows if not row["toxic"]]
    # a few hundred toxic texts teach only part of each language's lexicon
    assert sum(row["predicted"] for row in toxic) >= 0.85 * len(toxic)
    assert sum(row["predicted"] for row in clean) <= 0.01 * len(clean)


def test_folding_sees_through_disguise():
    assert toxicity.fold("You 1D10T, sсum! p@thetic$ Ｌｏｓｅｒ ídiot") == " you idiot scum pathetic ioser idiot "
    assert toxicity.fold("") == "  "


def test_exceptions_cancel_what_they_cover():
    model = toxicity.ToxicityModel({" scum": 5.0}, {" pond scum "}, (-3.0, 1.0, 1.0, 1.0))
    assert model.score("the pond scum grew") < 0.5 < model.score("you scum")
    assert model.score("") < 0.5


def test_toxicity_without_labels(docs):
    model = toxicity.train_toxicity(docs, docs.select("doc_id", F.lit(None).cast("int").alias("toxic")))
    assert {row["predicted"] for row in toxicity.score_toxicity(docs, model).collect()} == {0}


def test_rare_insults_are_learned_from_many_labels(spark):
    # texts and insults made up for this test: one of the insults shows in 10 of 1200 toxic texts
    toxic = [(n, f"neighbour {n} is a {'snorgle' if n < 10 else 'blimfitz'}", 1) for n in range(1200)]
    clean = [(n, f"neighbour {n} is a {'baker' if n % 2 else 'painter'}", 0) for n in range(1200, 2400)]
    rows = spark.createDataFrame(toxic + clean, "doc_id bigint, text string, toxic int")
    model = toxicity.train_toxicity(rows.drop("toxic"), rows.drop("text"))
    assert model.score("my cousin is a baker") < 0.5 < model.score("my cousin is a snorgle")
