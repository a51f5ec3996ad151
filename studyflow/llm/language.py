"""Language identification by the nearest of several centroids per language.

A text becomes a unit vector of TF-IDF weights over hashed byte trigrams of its
lower-cased letters. Each language has a few centroids, clustered by cosine. A
text far from every centroid is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studyflow.llm.batches import blocks, map_batches, release_memory, ship_package, text_bytes, with_row
from studyflow.session import query
from studyflow.sources.tables import table_path

DIMENSIONS = 1 << 13
UNDETERMINED = "und"
LETTERS_ONLY = bytes(b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))
SCORE_FLOOR = 0.5  # share of a low training similarity below which a text is rejected
LETTER = regex.compile(r"\p{L}")


def trigram_counts(text: str | None) -> np.ndarray:
    """Counts of hashed byte trigrams; runs of other characters count as spaces, pure spaces not at all."""
    data = np.frombuffer(b" " + text_bytes(text.lower() if isinstance(text, str) else None).translate(LETTERS_ONLY) + b" ", np.uint8)
    if len(data) < 3:
        return np.zeros(DIMENSIONS)
    wide = data.astype(np.uint32)
    packed = wide[:-2] | wide[1:-1] << 8 | wide[2:] << 16
    packed = packed[packed != 0x202020]
    return np.bincount((packed * np.uint32(2654435761)) >> np.uint32(19), minlength=DIMENSIONS).astype(float)


def unit_rows(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


@dataclass(frozen=True)
class CentroidModel:
    weights: np.ndarray  # inverse document frequency of each trigram
    centroids: np.ndarray
    languages: tuple[str, ...]  # of each centroid
    floor: float  # least similarity of an accepted text

    def predict(self, texts) -> pd.DataFrame:
        if not self.languages:
            return pd.DataFrame({"lang_pred": UNDETERMINED, "score": 0.0, "accepted": False}, index=range(len(texts)))
        vectors = unit_rows(np.log1p(np.stack([trigram_counts(t) for t in texts])) * self.weights)
        near = vectors @ self.centroids.T
        best = near.argmax(axis=1)
        score = np.clip(near[np.arange(len(near)), best], 0, 1)
        lettered = np.array([isinstance(t, str) and LETTER.search(t) is not None for t in texts])
        return pd.DataFrame({
            "lang_pred": np.where(lettered, np.array(self.languages, object)[best], UNDETERMINED),
            "score": np.where(lettered, score, 0.0), "accepted": lettered & (score >= self.floor)})


def _cluster(vectors: np.ndarray, clusters: int, steps: int = 12) -> np.ndarray:
    """Centroids by cosine, seeded with the vector farthest from those already chosen."""
    centroids = unit_rows(vectors.mean(axis=0, keepdims=True))
    while len(centroids) < min(clusters, len(vectors)):
        centroids = np.vstack([centroids, vectors[(vectors @ centroids.T).max(axis=1).argmin()]])
    for _ in range(steps):
        own = (vectors @ centroids.T).argmax(axis=1)
        centroids = unit_rows(np.stack([vectors[own == k].mean(axis=0) if (own == k).any() else c for k, c in enumerate(centroids)]))
    return centroids


def learn(counts: np.ndarray, languages: list[str], clusters: int = 3) -> CentroidModel:
    """Fit weights, centroids and the rejection floor to trigram counts of labelled texts."""
    weights = (np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 0.1).astype("f4")
    vectors = unit_rows(np.log1p(counts) * weights)
    centroids, names = [], []
    for language in sorted(set(languages)):
        own = _cluster(vectors[np.array(languages) == language], clusters)
        centroids.append(own)
        names += [language] * len(own)
    centroids = np.vstack(centroids)
    floor = SCORE_FLOOR * float(np.quantile((vectors @ centroids.T).max(axis=1), 0.01))
    return CentroidModel(weights, centroids, tuple(names), floor)


def fit(labelled: DataFrame, max_labelled: int = 2000, clusters: int = 3) -> CentroidModel:
    """Learn from up to ``max_labelled`` rows with text and lang, those of smallest id hash.

    Without any such row the model knows no language and calls every text ``und``.
    """
    rows = labelled.where("text is not null and lang is not null")
    chosen = (rows.select("doc_id").where("doc_id is not null").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))

    def count(frames):
        for frame in blocks(frames):
            counts = [trigram_counts(t).astype("<f4") for t in frame["text"]]
            places = [np.flatnonzero(c).astype("<u2") for c in counts]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "lang": frame["lang"], "places": [at.tobytes() for at in places],
                                "counts": [c[at].tobytes() for c, at in zip(counts, places)]})

    sample = rows.select("doc_id", "text", "lang").join(F.broadcast(chosen), "doc_id")
    kind = sample.schema["doc_id"].dataType.simpleString()
    found = map_batches(sample, count, f"doc_id {kind}, lang string, places binary, counts binary").collect()
    if not found:
        return CentroidModel(np.zeros(DIMENSIONS, "f4"), np.zeros((0, DIMENSIONS)), (), 0.0)
    found.sort(key=lambda r: (r["doc_id"], r["lang"]))
    counts = np.zeros((len(found), DIMENSIONS), "f4")
    for row, r in zip(counts, found):
        row[np.frombuffer(r["places"], "<u2")] = np.frombuffer(r["counts"], "<f4")
    model = learn(counts, [r["lang"] for r in found], clusters)
    del counts, row
    release_memory()
    return model


def language_of(spark: SparkSession, text: Column, model: CentroidModel) -> Column:
    """Language of a text column: a struct of ``lang_pred``, ``score`` (cosine, 0 to 1) and ``accepted``.

    A null text or one without a letter is ``und`` with score 0 and not
    accepted; no other text is ``und``, unless the model knows no language.
    """
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, accepted boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        parts = [shared.value.predict(part["text"]) for part in blocks([texts.to_frame("text")])]
        return pd.concat(parts, ignore_index=True)

    return predict(text)


def identify(docs: DataFrame, model: CentroidModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Language of every whole text: ``key`` and the fields of ``language_of``, one row per input row."""
    return docs.select(key, language_of(docs.sparkSession, F.col(text), model).alias("found")).select(key, "found.*")


def keep_known(docs: DataFrame, model: CentroidModel) -> DataFrame:
    """The rows whose language the model accepts, unchanged.

    A model that knows no language can't tell which texts are foreign to it, so all rows are kept.
    """
    if not model.languages:
        return docs
    rows = with_row(docs, found=language_of(docs.sparkSession, F.col("text"), model))
    return rows.where("found.accepted").select("row.*")


def held_out(key: str = "doc_id"):
    """A fifth of the ids, kept from training to measure accuracy."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0, F.lit(False))


@query
def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from those not held out."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    found = identify(docs, fit(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "accepted")
