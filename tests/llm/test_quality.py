"""The additive model: held-out accuracy, interactions, and odd texts."""

import os
import zlib

import numpy as np
import pyarrow as pa

from tillflow.llm.labelled import choose_rows, held_out, training_texts
from tillflow.llm.quality import FEATURES, drop_low_quality, features, fit, score_quality, train_quality_model


def test_held_out_accuracy(spark):
    root = os.environ["TEST_DATA_DIR"] + "/sf0.1"
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    model = train_quality_model(docs, labels)
    scored = score_quality(docs, model, ["doc_id"]).selectExpr("row.doc_id", "score").join(labels, "doc_id")
    rows = scored.where(held_out(scored.doc_id, 3, 1)).toPandas()
    wrong = (rows.score >= 0.5).astype(int) != rows.quality
    print("wrong of held out:", wrong.sum(), len(rows))
    assert len(rows) > 1000 and wrong.mean() < 0.02
    assert wrong[rows.quality == 0].mean() < 0.1


def test_pairs_learn_what_single_features_cannot():
    rng = np.random.default_rng(0)
    values = rng.random((4000, 3))
    labels = ((values[:, 0] > 0.5) ^ (values[:, 2] > 0.5)).astype(float)
    model = fit(values[:3000], labels[:3000])
    assert model.pairs[0] == (0, 2)
    assert ((model.score(values[3000:]) >= 0.5) == labels[3000:]).mean() > 0.95


def test_features_of_odd_texts():
    texts = [None, "", " \n ", "a", "!", "x y x y x y", "Ab! 9", "word " * 100_000]
    rows = features(pa.array(texts, pa.string()))
    assert np.isfinite(rows).all() and not rows[:2].any()
    named = dict(zip(FEATURES, rows[5]))
    assert (named["distinct_words"], named["distinct_triples"], named["repeated_next"]) == (2 / 6, 2 / 6, 0)
    assert dict(zip(FEATURES, rows[4]))["bare_marks"] == 1
    for i, text in enumerate(texts):
        assert (features(pa.array([text], pa.string()))[0] == rows[i]).all()


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, "good text here", 3.0), (1, "good text here", 3.0), (None, None, None), (2, "", 1.0)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, quality int")
    model = train_quality_model(docs, labels)
    assert [r.score for r in score_quality(docs, model, ["score"]).collect()] == [0.5] * 4
    kept = drop_low_quality(docs, model)
    assert kept.schema == docs.schema and kept.count() == 4
    assert drop_low_quality(docs.limit(0), model).count() == 0


def test_training_rows_are_bounded_and_outside_the_fold(spark):
    docs = spark.range(500).selectExpr("id doc_id", "cast(id as string) text")
    labels = spark.range(500).selectExpr("id doc_id", "1 quality")
    rows = training_texts(docs, choose_rows(labels, "quality", 3, 1, 50)).collect()
    assert len(rows) == 50 and all(zlib.crc32(r.text.encode()) % 3 != 1 for r in rows)


def test_a_repeated_id_gives_one_training_row(spark):
    docs = spark.range(900).selectExpr("if(id < 800, 1000, id) doc_id", "cast(id as string) text")
    labels = docs.selectExpr("doc_id", "1 quality").distinct()
    rows = training_texts(docs, choose_rows(labels, "quality", 1, 1, 500)).collect()
    assert len(rows) == len({r.id for r in rows}) == 101
