"""Operators on empty tables, clashing names, repeated ids, long texts and characters at the edge of a range."""

from __future__ import annotations

import numpy as np
import pytest
from tokenizers import Tokenizer

from conformer.llm import bpe, exact_copies, fingerprints, licenses, line_dedup, ngram_join, packing, sharding

VOCABULARY = bpe.vocabulary_path("word_bpe_49k.json")


@pytest.mark.parametrize("guess", [True, False])
def test_letters_whose_lower_case_lies_elsewhere_are_encoded_like_the_library(guess):
    library, own = Tokenizer.from_file(VOCABULARY), bpe.WordTokenizer(VOCABULARY, guess)
    letters = [chr(c) for c in range(32, 0x250)]
    texts = [t for c in letters for t in (f"a{c}", f"{c}a", f"b {c} c", f"{c}{c}1")]
    for text, ids in zip(texts, own.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_ids_stay_right_when_words_are_dropped_from_memory(monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED_WORDS", 3)
    library, own = Tokenizer.from_file(VOCABULARY), bpe.WordTokenizer(VOCABULARY, guess=False)
    for text in ["one two three, four", "two five \x02six\x7f", "one seven", "five two four <|endoftext|> eight", "two one"] * 2:
        assert np.frombuffer(next(own.encode([text])), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    results = [fingerprints.fingerprint_edits(docs), packing.pack_documents(docs, VOCABULARY), bpe.encode_and_decode(docs, VOCABULARY),
               licenses.scan_licenses(docs), ngram_join.near_duplicates(docs), line_dedup.drop_repeated_lines(docs), exact_copies.drop_exact_copies(docs)]
    assert [r.count() for r in results] == [0] * len(results)


def test_fingerprints_do_without_ranges(spark):
    docs = spark.createDataFrame([(1, "one two"), (2, "three")], "doc_id long, text string")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        assert fingerprints.fingerprint_edits(docs).count() == 2
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_only_copies_are_dropped_whatever_ids_they_share(spark):
    docs = spark.createDataFrame([(0, "a"), (1, "a"), (1, "b"), (None, "a"), (None, None)], "doc_id long, text string")
    left = {(r.doc_id, r.text) for r in exact_copies.drop_exact_copies(docs).collect()}
    assert left == {(0, "a"), (1, "b"), (None, None)}


def test_shards_keep_other_columns_and_refuse_clashes(spark):
    docs = spark.createDataFrame([(None, k) for k in range(50)], "doc_id long, row_number long")
    rows = sharding.assign_shards(docs, 4).collect()
    assert sorted(r.row_number for r in rows) == list(range(50)) and sorted((r.shard, r.slot) for r in rows) == sorted((k % 4, k // 4) for k in range(50))
    with pytest.raises(ValueError, match="slot"):
        sharding.assign_shards(docs.withColumnRenamed("row_number", "Slot"), 4)


def test_texts_longer_than_a_slice_are_compared_whole(spark):
    words = [f"w{k * 7919 % 1_000_003}" for k in range(200_000)]  # over a megabyte
    texts = [" ".join(words), " ".join([*words[:-9], "end"]), " ".join(words[:100_000])]
    found = ngram_join.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.component_id, r.n_shingles) for r in found} == {
        k: (0 if k < 2 else 2, len({tuple(w[i:i + 5]) for i in range(len(w) - 4)})) for k, w in enumerate(t.split() for t in texts)}
