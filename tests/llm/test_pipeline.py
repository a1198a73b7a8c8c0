"""The corpus pipeline, stage by stage, on small tables made for it."""

import random

import pytest

import corpus_pipeline as pipeline

WORDS = "amber basin cedar delta ember fjord grove haven inlet jetty knoll ledge marsh north ocean plain".split()


def prose(start, n=60):
    """Made-up sentences, different for each start."""
    rng = random.Random(start)
    return " ".join(rng.choice(WORDS) + rng.choice("aeiou") for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """documents: 0-59 prose, 60-89 made-up junk, then copies, a passage of many texts, a benchmark text and odd rows."""
    rows = [(i, prose(i)) for i in range(60)] + [(i, "!! $$ " + "buy%%% " * (i - 40)) for i in range(60, 90)]
    labels = [(i, int(i < 60), 0) for i in range(0, 90)]
    passage = " ".join(f"passage{c}" for c in "abcdefghijklmnopqrstuvwxyzabcdefghijklmnopqrstuvwxyzabcdef")
    rows += [(100, prose(3)), (101, prose(200, 200)), (102, prose(200, 200) + " end")]
    rows += [(110 + i, prose(300 + i) + "\n" + passage) for i in range(5)]
    rows += [(120, "start " + prose(400, 40) + " end"), (130, None), (131, ""), (None, prose(500)), (7, prose(7))]
    path = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows],
                          "doc_id long, text string, lang string, source string, n_chars int").write.parquet(
        f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([("b1", prose(400, 40))], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_stages_take_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, seen = docs.dtypes, {}
    for name, stage in pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.dtypes == columns, name
        rows = docs.collect()
        docs, seen[name] = spark.createDataFrame(rows, docs.schema), rows
    ids = {name: {r.doc_id for r in rows} for name, rows in seen.items()}
    good = ids["quality classifier"]
    assert not good & set(range(60, 90)) and good >= set(range(60)) | {100, 101, 110, 120}
    passages = [r.doc_id for r in seen["line dedup"] if "passagea" in (r.text or "")]
    # The copy 100 has no line of its own, so it goes with its lines.
    assert passages == [110] and ids["line dedup"] == good - {100}
    assert all(r.n_chars == len(r.text or "") for r in seen["line dedup"])
    unique = [r.doc_id for r in seen["SimHash near-dedup"]]
    assert set(range(60)) - set(unique) == set() and len(unique) == len(set(unique))
    assert {101, 130, None} <= set(unique) and not {100, 102, 131} & set(unique)
    assert set(unique) - ids["benchmark decontamination"] == {120}


def test_no_scrap_of_a_near_copy_stays(spark):
    lines = [prose(600 + i, 20) for i in range(13)]
    texts = {1: lines[:12], 2: [*lines[:11], lines[12]], 3: [lines[0], *(prose(700 + i, 20) for i in range(2))]}
    docs = spark.createDataFrame([(i, "\n".join(text), 0, "x") for i, text in texts.items()],
                                 "doc_id long, text string, n_chars int, _ string")
    left = {r.doc_id: r.text for r in pipeline.drop_lines(spark, docs, "").collect()}
    # The line that all three share goes from the third, of which enough is left to stay.
    assert left == {1: "\n".join(texts[1]), 3: "\n".join(texts[3][1:])}


def test_run_packs_what_is_left(spark, folder):
    packed = pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.collect()} >= set(range(60)) and "sequence_id" in packed.columns


def test_every_stage_takes_an_empty_table(spark, folder):
    nothing = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for name, stage in pipeline.STAGES:
        assert stage(spark, nothing, folder).collect() == [], name
