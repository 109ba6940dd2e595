"""Spelling variants: equal to comparing every pair of words."""

from __future__ import annotations

import random
import re
from collections import Counter

from conformer.llm.spelling import LONGEST_WALK, spelling_variants, word_counts, words_in


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    same = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)):] == b[same + 1:]


def _expected(words, times=5):
    near = {a: [b for b in words if _one_edit(a, b)] for a in words}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda o: (-words[o], o), default=None)
        form[word] = best if best is not None and words[best] >= times * words[word] else None
    rows = set()
    for word in words:
        root = word
        while form[root] is not None:
            root = form[root]
        rows.add((word, words[word], len(near[word]), form[word], words.get(form[word]), root))
    return rows


def _rows(frame):
    return {(r.word, r.n, r.n_near, r.form, r.form_n, r.root) for r in frame.collect()}


def _made_up():
    """Invented words of a few letters, so that many are one edit apart, with copies that have one or two edits."""
    rng, words = random.Random(3), {}
    for length in [1, 2, 3, 5, 6, 7, 8, 11, 12, LONGEST_WALK - 1, LONGEST_WALK, LONGEST_WALK + 1, LONGEST_WALK + 2, 300]:
        for _ in range(8):
            word = "".join(rng.choice("abé") for _ in range(length))
            for _ in range(7):
                words[word] = rng.choice([1, 2, 5, 10, 25, 50, 250, 1250])
                at = rng.randrange(len(word) + 1)
                word = word[:at] + rng.choice(["", "a", "b", "é", "ÿ"]) + word[at + rng.choice([0, 1]):] or "a"
    return words


def test_variants_equal_comparing_all_pairs(spark):
    words = _made_up()
    frame = spark.createDataFrame([*words.items(), (None, 7)], "word string, n int")
    assert _rows(spelling_variants(frame)) == _expected(words)


def test_words_are_counted_over_whole_texts(spark):
    texts = ["Straße, straße! STRASSE×3 abc", None, "", "123", "naïveté " * 9_000, "naïvetÉ x-naïveté", "Ärger ärger"]
    want = Counter(w.translate({k: k + 32 for k in range(65, 91)}) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    docs = spark.createDataFrame([(t, 1, None) for t in texts], "text string, word int, doc_id long")
    assert {r.word: r.n for r in word_counts(words_in(docs), 6, 1).collect()} == {w: n for w, n in want.items() if len(w) >= 6}
    assert [r.word for r in word_counts(words_in(docs)).collect()] == ["naïveté"]


def test_no_words_give_no_rows(spark):
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0
    assert _rows(spelling_variants(spark.createDataFrame([("single", 9)], "word string, n long"))) == {("single", 9, 0, None, None, "single")}
