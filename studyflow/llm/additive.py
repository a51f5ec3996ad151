"""Text quality by a generalised additive model with pairwise interactions.

Every feature has a lookup table over its bins, and so has every chosen pair of
features. A text's log-odds of being good are the sum of the entries it falls
into, so each table can be read and plotted on its own. The tables are learned
by boosting in turns: one shallow tree over one feature's bins at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyflow.llm.batches import blocks, map_batches, text_bytes
from studyflow.llm.words import word_hashes
from studyflow.session import query
from studyflow.sources.tables import table_path

FEATURES = ("log_words", "word_bytes", "symbols", "exclamations", "upper", "digits", "stops", "distinct", "most_frequent",
            "same_as_previous", "repeated_lines")
HELD_OUT_PART, PARTS = 2, 4
GOOD_SCORE = 0.7

CLASSES = np.stack([np.isin(np.arange(256), np.frombuffer(characters, np.uint8)) for characters in (
    b" \t\n\v\f\r", b"#*$%&|<>", b"!", bytes(range(65, 91)), bytes(range(48, 58)), b".,;:?")]).astype(np.int64)


def text_features(texts: list[bytes]) -> np.ndarray:
    """One row of ``FEATURES`` for each whole text; all zeros for one without words."""
    out = np.zeros((len(texts), len(FEATURES)))
    for i, (text, words) in enumerate(zip(texts, word_hashes(texts))):
        if not len(words):
            continue
        space, symbols, exclamations, upper, digits, stops = CLASSES @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        size, n = len(text) - space, len(words)
        counts = np.unique(words, return_counts=True)[1]
        lines = [line for line in text.split(b"\n") if line.strip()]
        out[i] = (np.log1p(n), size / n, symbols / n, exclamations / n, upper / size, digits / size, stops / n, len(counts) / n,
                  counts.max() / n, np.count_nonzero(words[1:] == words[:-1]) / n, 1 - len(set(lines)) / len(lines))
    return out


@dataclass(frozen=True)
class AdditiveModel:
    """``cuts`` of each feature, a ``table`` over its bins, and for each pair of features a table over both."""

    intercept: float
    cuts: tuple[np.ndarray, ...]
    tables: tuple[np.ndarray, ...]
    pairs: dict[tuple[int, int], np.ndarray]

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(cuts, features[:, i], side="right") for i, cuts in enumerate(self.cuts)])

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of being good for each row of features."""
        bins = self.bins(features)
        total = np.full(len(features), self.intercept)
        for table, at in zip(self.tables, bins):
            total += table[at]
        for (a, b), table in self.pairs.items():
            total += table[bins[a], bins[b]]
        return 1 / (1 + np.exp(-total))


def _best_cut(gradient: np.ndarray, weight: np.ndarray, smoothing: float) -> tuple[float, int]:
    """Gain and place of the best cut in a row of bins; place 0 if no cut gains."""
    g, w = np.cumsum(gradient), np.cumsum(weight)
    gain = g ** 2 / (w + smoothing) + (g[-1] - g) ** 2 / (w[-1] - w + smoothing) - g[-1] ** 2 / (w[-1] + smoothing)
    at = int(np.argmax(gain[:-1])) if len(gain) > 1 else 0
    return (float(gain[at]), at + 1) if len(gain) > 1 and gain[at] > 1e-9 else (0.0, 0)


def _tree(gradient: np.ndarray, weight: np.ndarray, smoothing: float, depth: int = 2) -> np.ndarray:
    """Values of a shallow regression tree over one feature's bins."""
    at = _best_cut(gradient, weight, smoothing)[1] if depth else 0
    if not at:
        return np.full(len(gradient), gradient.sum() / (weight.sum() + smoothing))
    return np.concatenate([_tree(gradient[part], weight[part], smoothing, depth - 1) for part in (slice(at), slice(at, None))])


def _pair_tree(gradient: np.ndarray, weight: np.ndarray, smoothing: float) -> tuple[float, np.ndarray]:
    """Gain and values of a tree that cuts the first feature, then the second on either side."""
    best, values = 0.0, np.zeros_like(gradient)
    for at in range(1, len(gradient)):
        gain, sides = 0.0, []
        for part in (slice(at), slice(at, None)):
            g, w = gradient[part].sum(axis=0), weight[part].sum(axis=0)
            gain += _best_cut(g, w, smoothing)[0] + g.sum() ** 2 / (w.sum() + smoothing)
            sides.append((part, g, w))
        if gain > best:
            best = gain
            for part, g, w in sides:
                values[part] = _tree(g, w, smoothing, 1)
    return best, values


def learn(features: np.ndarray, good: np.ndarray, rounds: int = 150, pair_rounds: int = 20, max_pairs: int = 4, max_bins: int = 32,
          rate: float = 0.1, smoothing: float = 5.0) -> AdditiveModel:
    """Boost all features in turn, then the pairs that explain most of what is left.

    Without rows every text scores 0.5.
    """
    intercept = float(np.log((good.sum() + 0.5) / (len(good) - good.sum() + 0.5)))
    quantiles = np.linspace(0, 1, max_bins + 1)[1:-1]
    cuts = tuple(np.unique(np.quantile(column, quantiles)) if len(column) else np.empty(0) for column in features.T)
    tables = tuple(np.zeros(len(c) + 1) for c in cuts)
    pairs: dict[tuple[int, int], np.ndarray] = {}
    model = AdditiveModel(intercept, cuts, tables, pairs)
    if not len(good):
        return model
    bins, total = model.bins(features), np.full(len(good), intercept)

    def slopes(at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(at, good - p, size), np.bincount(at, p * (1 - p), size)

    for _ in range(rounds):
        for table, at in zip(tables, bins):
            step = rate * _tree(*slopes(at, len(table)), smoothing)
            table += step
            total += step[at]

    def grid(pair: tuple[int, int]):
        shape = tuple(len(tables[i]) for i in pair)
        at = bins[pair[0]] * shape[1] + bins[pair[1]]
        return at, [s.reshape(shape) for s in slopes(at, shape[0] * shape[1])]

    gains = {pair: _pair_tree(*grid(pair)[1], smoothing)[0] for pair in combinations(range(len(tables)), 2)}
    for pair in sorted(gains, key=gains.get, reverse=True)[:max_pairs]:
        pairs[pair] = np.zeros([len(tables[i]) for i in pair])
    for _ in range(pair_rounds):
        for pair, table in pairs.items():
            at, both = grid(pair)
            step = rate * _pair_tree(*both, smoothing)[1]
            table += step
            total += step.ravel()[at]
    return model


def _with_features(rows: DataFrame, keep: str) -> DataFrame:
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in blocks(frames):
            found = text_features([text_bytes(text) for text in block["text"]])
            yield block[[keep]].assign(features=list(found))

    return map_batches(rows.select(keep, "text"), run, f"{keep} {rows.schema[keep].dataType.simpleString()}, features array<double>")


def fit(docs: DataFrame, labels: DataFrame, max_labelled: int = 5000) -> AdditiveModel:
    """Learn from up to ``max_labelled`` labelled documents, those of smallest id hash.

    ``quality`` is 1 for good and 0 for poor; of several labels the lowest counts.
    """
    labelled = (labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("good"))
                .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    sample = docs.select("doc_id", "text").join(F.broadcast(labelled), "doc_id")
    rows = sorted((r.good, r.features) for r in _with_features(sample, "good").collect())
    return learn(np.array([r[1] for r in rows]).reshape(-1, len(FEATURES)), np.array([float(r[0]) for r in rows]))


def score(docs: DataFrame, model: AdditiveModel, keep: list[str] | None = None) -> DataFrame:
    """``score`` (0 to 1) of each whole text, beside the columns named in ``keep`` (default: doc_id).

    A null text counts as empty and is scored like any text without words.
    """
    rows = docs.select(F.struct(*(["doc_id"] if keep is None else keep)).alias("row"), "text")

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in blocks(frames):
            yield block[["row"]].assign(score=model.score(text_features([text_bytes(text) for text in block["text"]])))

    row = rows.schema["row"].dataType.simpleString()
    return map_batches(rows, run, f"row {row}, score double").select("row.*", "score")


@query
def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labelled ones."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % PARTS == HELD_OUT_PART
    model = fit(docs, spark.read.parquet(table_path(data_dir, "labels")).where(~held_out))
    return score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))
