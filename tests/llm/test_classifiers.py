"""Quality and toxicity: held-out accuracy, whole texts, odd rows."""

import os
import random
import zlib

import numpy as np
import pytest

from stockpulse.llm import labelled, quality, queries, toxicity


def held_out_rows(spark, run, label, folder):
    """(label, predicted) of held-out labelled documents."""
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    found = {r.doc_id: r for r in run(spark, path).collect()}
    assert len(found) == spark.read.parquet(f"{path}/documents.parquet").count()
    for doc_id, row in found.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0) and 0 <= row.score <= 1
    marks = spark.read.parquet(f"{path}/labels.parquet").select("doc_id", label).collect()
    return np.array([(y, found[i].predicted) for i, y in marks if found[i].held_out])


def test_quality_of_held_out_documents(spark):
    rows = held_out_rows(spark, queries.document_quality, "quality", "sf0.1")
    assert (rows[:, 0] == rows[:, 1]).mean() > 0.98


def test_toxicity_of_held_out_documents(spark):
    rows = held_out_rows(spark, queries.document_toxicity, "toxic", "sf0.1")
    toxic = rows[:, 0] == 1
    assert rows[toxic, 1].mean() > 0.8 and rows[~toxic, 1].mean() < 0.04


def made_up(n, rng):
    """Invented sentences; every third holds an invented insult."""
    words = "river stone lamp green walk table seven cloud paper music window garden".split()
    texts = [[rng.choice(words) for _ in range(rng.randrange(5, 60))] for _ in range(n)]
    for text in texts[::3]:
        text.insert(rng.randrange(len(text)), rng.choice(["grumbfool", "snaggwit"]))
    return [" ".join(t) for t in texts], np.arange(n) % 3 == 0


def test_misspelt_and_late_insults_are_found():
    texts, toxic = made_up(600, random.Random(4))
    model = toxicity.fit(texts, toxic)
    clean = "river stone lamp green walk table seven cloud paper music window garden " * 400
    assert toxicity.log_odds(clean, model) < 0
    assert toxicity.log_odds(clean + "you snaggwit", model) > 0
    assert toxicity.log_odds("river grumbfooll stone", model) > toxicity.log_odds("river umbrella stone", model)


@pytest.mark.parametrize("module", [quality, toxicity])
def test_models_without_both_classes(module):
    for texts, labels in (([], []), (["a b", None], [True, True]), (["", None], [True, False])):
        model = module.fit(texts, np.array(labels, bool))
        assert np.isfinite([module.log_odds(t, model) for t in (None, "", "a", "a b " * 50_000)]).all()


def test_odd_rows(spark):
    texts, toxic = made_up(90, random.Random(1))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*texts, None, ""])] + [(None, None, "x"), (1, texts[1], "x")],
                                 "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic)] + [(3, None), (None, 1), (4, 1), (999, 0)],
                                   "doc_id long, toxic int")
    found, marks = labelled.labelled_texts(docs, labels, "toxic", 50)
    assert len(found) == len(marks) <= 51 and not any(
        zlib.crc32(str(texts.index(t)).encode()) % 5 == 0 for t in found if t)
    model = toxicity.fit(found, marks)
    rows = docs.withColumn("score", labelled.probability(docs, model, toxicity.log_odds)).collect()
    assert len(rows) == len(texts) + 4 and all(0 <= r.score <= 1 for r in rows)
    assert labelled.labelled_texts(docs, labels.limit(0), "toxic", 50)[0] == []


def test_repeated_documents_do_not_enlarge_the_sample(spark):
    docs = spark.createDataFrame([(i % 40, f"text {i % 80}") for i in range(800)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, toxic int")
    found, _ = labelled.labelled_texts(docs, labels, "toxic", 10)
    assert len(found) == len(set(found)) == 10
