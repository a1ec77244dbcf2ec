"""Toxicity scores on held-out rows."""

import random

import pytest
from pyspark.sql import functions as F

from libretto.llm.toxicity import fit_toxicity, score_toxicity

LABELS = "doc_id long, toxic int, text string"


def test_learns_terms_and_pairs(spark):
    rng = random.Random(6)
    rows, labels = [], []
    for i in range(3000):
        text = [f"w{rng.randrange(400)}" for _ in range(rng.randint(5, 60))]
        # Made-up rule: "vile" is toxic on its own, "lot" only next to "those".
        for word, share in (("vile", 0.05), ("lot", 0.3), ("those", 0.3)):
            if rng.random() < share:
                text.insert(rng.randrange(len(text)), word)
        rows.append((i, " ".join(text), 0.5, "x"))
        labels.append((i, int("vile" in text or {"lot", "those"} <= set(text)), "x"))
    labels += [(None, 1, "x"), (5, None, "x"), (99_999, 1, "x")]
    rows += [(None, "vile", 0.1, "x"), (5001, None, 0.1, "x"), (5002, "", 0.1, "x"), (7, "vile", 0.1, "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, score double, terms string")
    model = fit_toxicity(documents, spark.createDataFrame(labels, LABELS).where("doc_id % 5 > 0"))
    found = score_toxicity(documents, model).collect()
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)
    scores = {r.document.doc_id: r.score for r in found}
    assert scores[None] > 0.5 > scores[5001] == scores[5002]
    held_out = [(scores[i] >= 0.5) == bool(t) for i, t, _ in labels[:3000] if i % 5 == 0]
    assert sum(held_out) > 0.97 * len(held_out)


@pytest.mark.parametrize("shares", [(0.08, 0.08), (0.04, 0.16)])
def test_finds_pairs_beside_common_insults(spark, shares):
    rng = random.Random(8)
    rows, labels = [], []
    for i in range(10_000):
        text = [f"w{rng.randrange(2000)}" for _ in range(rng.randint(5, 60))]
        # Made-up rule: "vile" makes a tenth of all texts toxic, "lot" and "those" only do together.
        text += [w for w, share in zip(("vile", "lot", "those"), (0.1, *shares), strict=True) if rng.random() < share]
        rng.shuffle(text)
        rows.append((i, " ".join(text)))
        labels.append((i, int("vile" in text or {"lot", "those"} <= set(text))))
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    model = fit_toxicity(documents, spark.createDataFrame(labels, "doc_id long, toxic int").where("doc_id % 2 = 0"))
    scores = {r.document.doc_id: r.score for r in score_toxicity(documents, model).collect()}
    unseen = [(scores[i] >= 0.5, toxic, "vile" in rows[i][1]) for i, toxic in labels if i % 2]
    pairs = [caught for caught, toxic, insult in unseen if toxic and not insult]
    clean = [caught for caught, toxic, _ in unseen if not toxic]
    assert len(pairs) > 15 and sum(pairs) >= 0.9 * len(pairs)
    assert sum(clean) < 0.01 * len(clean)


def test_without_labels_or_documents(spark):
    documents = spark.createDataFrame([(1, "a"), (None, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1)], "doc_id long, toxic int")
    assert {r.score for r in score_toxicity(
        documents, fit_toxicity(documents, labels.where(F.lit(False)))).collect()} == {0.0}
    assert score_toxicity(documents.limit(0), fit_toxicity(documents, labels)).collect() == []
