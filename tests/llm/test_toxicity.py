"""The word-piece model: held-out accuracy, unseen misspellings, odd texts.  All texts are made up."""

import os
import random

import numpy as np
import pyarrow as pa

from tillflow.llm.labelled import held_out
from tillflow.llm.toxicity import bags, fit, score_toxicity, train_toxicity_model


def test_held_out_accuracy(spark):
    root = os.environ["TEST_DATA_DIR"] + "/sf0.1"
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    model = train_toxicity_model(docs, labels)
    scored = score_toxicity(docs, model, ["doc_id"]).selectExpr("row.doc_id", "score").join(labels, "doc_id")
    rows = scored.where(held_out(scored.doc_id, 5, 0)).toPandas()
    hit = rows.score >= 0.5
    print("accuracy", (hit == rows.toxic).mean(), "recall", hit[rows.toxic == 1].mean(), "of", len(rows))
    assert len(rows) > 500 and (hit == rows.toxic).mean() > 0.92
    assert hit[rows.toxic == 1].mean() > 0.6


def test_unseen_misspellings():
    rng = random.Random(3)
    plain = ["river", "window", "garden", "paper", "yellow", "morning", "between", "kitchen"]
    texts, labels = [], []
    for i in range(600):
        words = [rng.choice(plain) for _ in range(30)]
        if i % 2:
            words[rng.randrange(30)] = rng.choice(["blockhead", "numbskull"])
        texts.append(" ".join(words))
        labels.append(i % 2)
    model = fit(*bags(pa.array(texts)), np.array(labels))
    score = lambda word: model.score(pa.array([f"the river in the morning {word} garden paper window"]))[0]
    assert score("blokhead") > 0.5 and score("numbskulls") > 0.5 and score("BLOCKHEAD!") > 0.5
    assert score("kitchens") < 0.5 and score("") < 0.5


def test_odd_texts_and_tables(spark):
    texts = [None, "", " ", "a", "same same same same", "é" * 9, "word " * 50_000]
    labels = np.array([1, 0, 1, 0, 1, 0, 0])
    scores = fit(*bags(pa.array(texts, pa.string())), labels).score(pa.array(texts, pa.string()))
    assert np.isfinite(scores).all() and scores[0] == scores[1]
    docs = spark.createDataFrame([(1, "x y", "a"), (1, "x y", "a"), (None, None, None)], "doc_id long, text string, score string")
    none = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, toxic int")
    model = train_toxicity_model(docs, none)
    assert [r.score for r in score_toxicity(docs, model, ["score"]).collect()] == [0.5] * 3
    assert score_toxicity(docs.limit(0), model, ["doc_id"]).collect() == []


def test_clean_labels_alone_give_low_scores(spark):
    docs = spark.range(300).selectExpr("id doc_id", "concat('plain words number ', id) text")
    model = train_toxicity_model(docs, docs.selectExpr("doc_id", "0 toxic"))
    assert max(r.score for r in score_toxicity(docs, model, ["doc_id"]).collect()) < 0.01
