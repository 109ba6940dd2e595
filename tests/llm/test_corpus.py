"""Corpus operators on small made-up texts, against plain Python and exact round trips."""

from __future__ import annotations

import hashlib
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from conformer.llm import (
    bpe, exact_copies, fingerprints, licenses, line_dedup, links, ngram_join, packing, quality, sharding, toxicity,
)

VOCABULARY = bpe.vocabulary_path("word_bpe_49k.json")
ODD = [None, "", " \n\t ", "one", "One two\n\nthree", "naïve Straße 你好 🎉 it's 12", "<|endoftext|> a <|ENDOFTEXT|>", "x" * 5000]


def _docs(spark, texts, first=0):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(first + k, t, "n", 7) for k, t in enumerate(texts)], "doc_id long, text string, node string, key int")


def _words(seed, n, letters="abcdefgh"):
    rng = random.Random(seed)
    return ["".join(rng.choice(letters) for _ in range(rng.randint(2, 6))) for _ in range(n)]


def test_encoding_equals_the_library_and_decodes(spark):
    texts = [*ODD, " ".join(_words(1, 400)), "aaaa aaaaaaa ---- ''' ''s 've"]
    library = Tokenizer.from_file(VOCABULARY)
    for row in bpe.encode_and_decode(_docs(spark, texts), VOCABULARY).collect():
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(bytes(row.ids), "<u4").tolist() == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_packing_is_gapless_and_as_tight_as_it_can_be(spark):
    texts = [*ODD, *[" ".join(_words(k, 20 * k)) for k in range(1, 30)]]
    library = Tokenizer.from_file(VOCABULARY)
    rows = packing.pack_documents(_docs(spark, texts), VOCABULARY, capacity=128).collect()
    used = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == used.get(r.sequence_id, 0)
        used[r.sequence_id] = r.offset + r.length
        ids = [*library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 0][r.start:r.start + 128]
        assert (r.length, r.ids_crc32) == (len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
    assert max(used.values()) <= 128 and len(used) <= sum(used.values()) // 128 + 2


@pytest.mark.parametrize("rows", [0, 1, 2, 7, 97, 1000])
def test_shards_are_even_gapless_and_reproducible(spark, rows):
    docs = spark.range(rows).withColumnRenamed("id", "doc_id")
    found = {r.doc_id: (r.shard, r.slot) for r in sharding.assign_shards(docs, 4, seed=3).collect()}
    assert found == {r.doc_id: (r.shard, r.slot) for r in sharding.assign_shards(docs.repartition(3), 4, seed=3).collect()}
    assert sorted(found.values()) == sorted((p % 4, p // 4) for p in range(rows))


def test_exact_copies_keep_the_longest_then_the_first(spark):
    texts = ["a b", "a  b", "ab", None, "", "c", "a  b", *["many"] * 30]
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_copies.exact_copies(_docs(spark, texts)).collect()}
    assert len(found) == len(texts)
    assert [found[k] for k in (0, 1, 6)] == [(1, 4, False), (1, 4, True), (1, 4, False)]
    assert found[3] == (3, 2, True) and found[5] == (5, 1, True) and found[9] == (7, 30, False)
    assert exact_copies.exact_copies(_docs(spark, texts).limit(0)).count() == 0


def test_fingerprints_compare_each_text_with_its_edit_and_its_successor(spark):
    texts = [*ODD, *[" ".join(_words(k, 300)) for k in (1, 1, 2)]]
    rows = {r.doc_id: r for r in fingerprints.fingerprint_edits(_docs(spark, texts, 10).repartition(3)).collect()}
    assert len(rows) == len(texts)
    for k, text in enumerate(texts):
        text, after = text or "", texts[(k + 1) % len(texts)] or ""
        edited = text[:len(text) - len(text) // 4] + after[:len(text) // 4]
        assert rows[10 + k].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    same, other = rows[10 + len(ODD)], rows[11 + len(ODD)]
    assert same.fingerprint == other.fingerprint and same.near_next == 1 and other.near_next < 0.1
    assert 0.5 < other.near_edited < 0.7


def test_license_notices_are_found_inside_texts(spark):
    apache = licenses.TEMPLATES["Apache-2.0 header"]
    texts = [*ODD, "some words before " + apache.upper() + " and after", "Released under the MIT license!", " ".join(_words(3, 200))]
    found = {(r.doc_id, r.license) for r in licenses.scan_licenses(_docs(spark, texts)).collect()}
    assert found == {(len(ODD), "Apache-2.0 header"), (len(ODD) + 1, "MIT")}


def test_ordinal_regression_learns_ordered_grades():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(3000, 5)).astype(np.float32)
    truth = features @ np.array([2, -1, 0, 0, 1]) + rng.logistic(size=3000) * 0.1
    grade = np.digitize(truth, [-2, 0, 2])
    weights, cuts = quality.fit_ordinal(features[:2000], grade[:2000], 4)
    assert (np.diff(cuts) > 0).all()
    assert (np.digitize(features[2000:] @ weights, cuts) == grade[2000:]).mean() > 0.9


def test_groups_packed_with_their_token_ids_are_bounded_by_text_size(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_BYTES", 10_000)
    docs = _docs(spark, [" ".join(_words(k, 200)) for k in range(60)])
    size = docs.selectExpr("sum(octet_length(text))").first()[0]
    rows = packing.pack_documents(docs, VOCABULARY, keep_ids=True).collect()
    assert len({r.doc_id for r in rows}) == 60
    assert len({r.sequence_id >> 40 for r in rows}) > size / 10_000 / 2
    assert len({r.sequence_id >> 40 for r in packing.pack_documents(docs, VOCABULARY).collect()}) == 1


def test_quality_and_toxicity_tell_made_up_classes_apart(spark):
    # Invented words stand for plain prose, junk and insults.
    plain = [" ".join(_words(k, 80)) for k in range(160)]
    marked = [t + " zqzqx wqzzy zqzqx" if k % 2 else t for k, t in enumerate(plain)]
    docs = _docs(spark, [*marked, None, ""])
    labels = spark.createDataFrame([(k, k % 2, k % 2) for k in range(120)] + [(500, None, None)], "doc_id long, quality int, toxic int")
    model = toxicity.train_toxicity(docs, labels)
    scores = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(docs, model).collect()}
    assert np.mean([(scores[k] >= 0.5) == bool(k % 2) for k in range(120, 160)]) > 0.9
    assert all(0 <= s <= 1 for s in scores.values()) and len(scores) == 162
    graded = {r.doc_id: r.tail_probability for r in quality.grade_quality(docs, quality.train_quality(docs, labels)).collect()}
    assert np.mean([(graded[k] >= 0.5) == bool(k % 2) for k in range(120, 160)]) > 0.9
    none = toxicity.train_toxicity(docs, labels.limit(0))
    assert max(r.toxicity for r in toxicity.score_toxicity(docs, none).collect()) < 0.01


def test_every_labelled_text_counts_for_toxicity(spark):
    # Invented words, a different one in each text.
    words = [f"{a}{b}qx{a}" for a in "abcdefgh" for b in "vwyz"]
    labels = spark.createDataFrame([(k, k % 2) for k in range(len(words))], "doc_id long, toxic int")
    model = toxicity.train_toxicity(_docs(spark, words), labels)
    for word in words:
        letters = toxicity._letters(np.frombuffer(word.encode(), dtype=np.uint8))
        known = model.gram_ratio[toxicity._buckets(letters, 0, toxicity.ORDER, len(letters) - toxicity.ORDER + 1)]
        assert not np.isnan(known).any()


def test_scale_of_toxicity_scores_comes_from_every_labelled_text(spark, monkeypatch):
    # Invented words stand for plain prose and insults.
    texts = [" ".join(_words(k, 30)) + " zqzqx wqzzy" * (k % 2) for k in range(40)]
    labels = spark.createDataFrame([(k, k % 2) for k in range(40)], "doc_id long, toxic int")
    fit, used = toxicity._logistic, []
    monkeypatch.setattr(toxicity, "_logistic", lambda measured: used.append(measured.count()) or fit(measured))
    toxicity.train_toxicity(_docs(spark, texts), labels)
    assert used == [40]


def _components(sets, similar):
    root = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if a < b and root[a] != root[b] and similar(sets[a], sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {k: low if r == high else r for k, r in root.items()}
    return root


def test_near_duplicates_equal_all_pairs(spark):
    rng, texts = random.Random(5), [*ODD, "One", "one"]
    for family in range(4):  # versions of one text, some similar and some not
        base = _words(100 + family, 30 * 4**family % 250 + 4)
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 25))):
                copy[rng.randrange(len(copy))] = "new" + str(rng.random())
            texts.append(" ".join(copy))
    grams = {}
    for k, text in enumerate(texts):
        words = (text or "").lower().split()
        grams[k] = {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    want = _components(grams, lambda a, b: a and b and 100 * len(a & b) >= 85 * len(a | b))
    rows = ngram_join.near_duplicates(_docs(spark, texts), words=4, percent=85).collect()
    assert {r.doc_id: r.component_id for r in rows} == want
    assert {r.doc_id: r.n_shingles for r in rows} == {k: len(g) for k, g in grams.items()}


def test_connected_groups_of_a_long_chain(spark):
    chain = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 99)], "a long, b long")
    found = {r.node: r.root for r in links.connected(chain).collect()}
    assert found == {k: 0 for k in range(1, 41)} | {100: 99}


def test_keys_of_few_members_are_compared_in_one_go(spark):
    members = spark.createDataFrame([(k // 5, k, k % 2) for k in range(50)], "key long, node long, traits long")
    compared = []

    def verify(pairs):
        compared.append({(r.a, r.b) for r in pairs.collect()})
        return pairs.where("a = 4 and b = 2")

    found = links.link_groups(members, verify, may_link=lambda one, other: one == other).collect()
    assert [(r.node, r.root) for r in found] == [(4, 2)]
    assert compared == [{(a, b) for a in range(50) for b in range(a) if a // 5 == b // 5 and (a - b) % 2 == 0}]


def test_many_pairs_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(links, "MANY_PAIRS", 100)
    members = spark.createDataFrame([(k // 20, k, 0) for k in range(60)], "key long, node long, traits long")
    compared = []

    def verify(pairs):
        compared.append([(r.a, r.b) for r in pairs.collect()])
        return pairs.where("a - b = 2")

    found = links.link_groups(members, verify, may_link=lambda one, other: one == other).collect()
    assert {r.node: r.root for r in found} == {k: k - k % 20 + k % 2 for k in range(60) if k % 20 > 1}
    assert sorted(sum(compared, [])) == [(a, b) for a in range(60) for b in range(a) if a // 20 == b // 20]
    assert max(map(len, compared)) < 300


def test_repeated_and_slightly_edited_lines_go_once(spark):
    line = " ".join(_words(7, 40))
    edited = line.replace(sorted(set(line.split()))[20], "mmm")
    texts = [f"{line}\nshort\nown words of the first text", f"{edited}\nshort", line, None, "", f"  {line.upper()}\n" + " ".join(_words(8, 40))]
    rows = {r.doc_id: r for r in line_dedup.drop_repeated_lines(_docs(spark, texts)).collect()}
    assert [rows[k].text for k in range(6)] == [texts[0], "", "", None, "", " ".join(_words(8, 40))]
    assert [rows[k].dropped_lines for k in range(6)] == [0, 2, 1, 0, 0, 1]
    assert line_dedup.drop_repeated_lines(_docs(spark, texts).limit(0)).count() == 0


def _word_edits(one, other):
    row = list(range(len(other) + 1))
    for i, a in enumerate(one, 1):
        before, row[0] = row[0], i
        for j, b in enumerate(other, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (a != b))
    return row[-1]


def test_similar_lines_are_found_wherever_they_are_edited(spark):
    rng, lines = random.Random(11), []
    for family in range(60):  # made-up lines of 1 to 40 words, each with copies that have up to a quarter of the words edited
        base = _words(200 + family, rng.choice([1, 3, 4, 5, 6, 7, 9, 10, 14, 20, 40]))
        for _ in range(4):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 4))):
                at = rng.randrange(len(copy))
                copy[at:at + 1] = rng.choice([[], ["new" + str(rng.random())], [copy[at], "more" + str(rng.random())]])
            lines.append(copy)
    lines = dict(enumerate(line for line in lines if line))
    root = _components(lines, lambda a, b: 5 * _word_edits(a, b) <= max(len(a), len(b)))
    blank = [(len(lines) + k, text) for k, text in enumerate(["", " ", "\t", "\t", "\r\n\r"])]
    docs = spark.createDataFrame([(k, " ".join(line)) for k, line in lines.items()] + blank, "doc_id long, text string")
    assert {r.doc_id for r in line_dedup.repeated_lines(docs).collect()} == {k for k, r in root.items() if k != r}
