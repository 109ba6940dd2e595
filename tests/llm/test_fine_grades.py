"""Quality grades with many distinct values."""

from __future__ import annotations

import random

from conformer.llm import quality


def test_the_highest_of_many_grades_are_learnt(spark):
    rng = random.Random(3)
    # Invented words; grades of 100 and more have a mark that lower ones lack.
    texts = [" ".join(rng.choice(["abc", "bcd", "cde", "def"]) for _ in range(40)) + " zqzqx wqzzy" * 5 * (k >= 100) for k in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = quality.train_quality(docs, spark.createDataFrame([(k, float(k)) for k in range(200)], "doc_id long, quality double"))
    assert model.grades[0] < 3 and model.grades[-1] > 196
    found = {r.doc_id: r.expected_grade for r in quality.grade_quality(docs, model).collect()}
    assert min(found[k] for k in range(100, 200)) > 100 > max(found[k] for k in range(100))
