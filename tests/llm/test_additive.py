"""The additive quality model: its features, tables and held-out accuracy."""

import numpy as np
from pyspark.sql import functions as F

from studyflow.llm import additive


def test_features_by_hand():
    text = b"Go go go!! 7% up.\n\nGo\nGo\n"
    words = [b"Go", b"go", b"go!!", b"7%", b"up.", b"Go", b"Go"]
    found = dict(zip(additive.FEATURES, additive.text_features([b"", text, b" \n"])[1]))
    size = sum(map(len, words))
    want = {"log_words": np.log1p(7), "word_bytes": size / 7, "symbols": 1 / 7, "exclamations": 2 / 7, "upper": 3 / size,
            "digits": 1 / size, "stops": 1 / 7, "distinct": 5 / 7, "most_frequent": 3 / 7, "same_as_previous": 1 / 7,
            "repeated_lines": 1 / 3}
    assert found.keys() == want.keys() and np.allclose(list(found.values()), [want[k] for k in found])
    assert not additive.text_features([b"", text, b" \n"])[[0, 2]].any()


def test_pairs_learn_what_single_features_cannot():
    """Good if exactly one of two features is high: each feature alone says nothing."""
    rng = np.random.default_rng(0)
    features = rng.random((4000, 3))
    good = ((features[:, 0] > 0.5) != (features[:, 1] > 0.5)).astype(float)
    model = additive.learn(features[:3000], good[:3000], rounds=20, pair_rounds=60, max_pairs=1)
    assert list(model.pairs) == [(0, 1)]
    assert ((model.score(features[3000:]) > 0.5) == good[3000:]).mean() > 0.97


def test_score_is_the_sum_of_table_entries():
    rng = np.random.default_rng(1)
    features = rng.random((500, 2))
    model = additive.learn(features, (features[:, 0] > 0.3).astype(float), rounds=30)
    for row in features[:20]:
        at = [int(np.searchsorted(cuts, x, side="right")) for cuts, x in zip(model.cuts, row)]
        total = model.intercept + sum(t[i] for t, i in zip(model.tables, at)) + sum(t[at[a], at[b]] for (a, b), t in model.pairs.items())
        assert np.isclose(model.score(row[None])[0], 1 / (1 + np.exp(-total)))


def test_held_out_documents(spark, data_root):
    found = additive.scored_documents(spark, f"{data_root}/sf0.1").where("held_out")
    rows = found.join(spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").where("quality is not null"), "doc_id").collect()
    poor = [r.predicted for r in rows if r.quality == 0]
    good = [r.predicted for r in rows if r.quality == 1]
    assert len(poor) > 100 and 1 - np.mean(poor) > 0.95 and np.mean(good) > 0.98


def test_odd_rows_and_no_labels(spark, make_docs):
    docs = make_docs([None, "", "some words", "some words", "x" * 600_000, "a b " * 200_000]).withColumn("score", F.lit(9))
    labels = spark.createDataFrame([(2, 1), (2, 0), (None, 1), (3, None), (4, 1)], "doc_id long, quality int")
    model = additive.fit(docs, labels)
    rows = {r.doc_id: r.score for r in additive.score(docs, model).collect()}
    assert len(rows) == 6 and all(0 <= s <= 1 for s in rows.values()) and rows[0] == rows[1] and rows[2] == rows[3]
    unlabelled = additive.fit(docs, labels.limit(0))
    assert {r.score for r in additive.score(docs, unlabelled, keep=["lang"]).collect()} == {0.5}
    assert additive.score(docs.limit(0), model).collect() == []
