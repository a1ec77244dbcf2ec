"""The pipeline on a small corpus with planted toxic, copied and leaked documents."""

import os
import random

import pytest

import corpus_pipeline

DOCUMENTS = ("doc_id long, text string, lang string, source string, n_chars long, "
             "score string, position string")


def write(spark, folder, documents, labels, benchmark):
    spark.createDataFrame(documents, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet")
    return str(folder)


@pytest.fixture()
def tokenizer():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR names no tokenizers")


def test_each_stage_takes_effect(spark, tmp_path, tokenizer):
    rng = random.Random(13)
    item = " ".join(f"question{rng.randrange(999)}" for _ in range(30))
    rows, labels, toxic, copies, leaked = [], [], set(), set(), set()
    for i in range(600):
        words = [f"w{rng.randrange(3000)}" for _ in range(rng.randint(60, 200))]
        if i % 9 == 0:
            # A made-up insult.
            words[5] = "scoundrel"
            toxic.add(i)
        elif i % 20 == 1:
            words[10:10] = item.split()
            leaked.add(i)
        rows.append((i, " ".join(words), "en", rng.choice(["a", "a", "b", None]), 7, "x", "x"))
        labels.append((i, 1, int(i in toxic)))
        if i % 25 == 2 and i not in toxic | leaked:
            rows.append((1000 + i, " ".join(words).upper(), "en", "a", None, None, "x"))
            copies.add(1000 + i)
    rows += [rows[3], (None, "no id but words", None, None, None, None, None),
             (2000, None, None, None, None, None, None), (2001, "", "en", "a", 0, "x", "x")]
    folder = write(spark, tmp_path / "data", rows, labels, [(1, item), (2, None)])
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(f"{tmp_path}/{number}")
        before, docs = docs, spark.read.parquet(f"{tmp_path}/{number}")
        if number < 4:
            assert docs.schema == before.schema
            kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    everything = {r[0] for r in rows}
    assert len(toxic & kept[0]) <= 0.05 * len(toxic)
    assert len(everything - toxic - kept[0]) <= 3
    gone = kept[0] - kept[1]
    # The two texts without words are near-duplicates of each other.
    assert gone == (copies & kept[0]) | {2001}
    assert kept[2] == kept[1] - leaked
    assert kept[3] == kept[2]
    written = {i for r in docs.collect() for i in r.doc_ids}
    assert written == kept[3] - {2000}


def test_empty_corpus(spark, tmp_path, tokenizer):
    folder = write(spark, tmp_path / "data", [], [], [])
    assert corpus_pipeline.run(spark, folder).collect() == []
