"""Removal of passages that repeat an earlier document.

A passage of ``window`` words or more that also stands in a document of smaller
id is removed. Every window has an anchor, the smallest hash among its short
word sequences, so equal windows have equal anchors, and neighbouring windows
mostly share one. The first document with an anchor is the reference for it:
its recurring passages become a suffix automaton, which goes to the tasks that
stream the later documents with the same anchors and take their matching
statistics. Windows that share an anchor with their reference but don't occur
there are settled among themselves by their hashes.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyflow.llm.automaton import SuffixAutomaton
from studyflow.llm.batches import blocks, map_batches, releasing, ship_package, text_bytes, with_row
from studyflow.llm.words import sequence_hashes, word_hashes
from studyflow.session import materialize, query
from studyflow.sources.tables import table_path

WINDOW = 13
ANCHOR_WORDS = 5
DOCUMENTS_PER_SHARE = 500  # later documents that one copy of a reference serves


def window_anchors(words: np.ndarray, window: int) -> np.ndarray:
    """The anchor of each window of a text, in order."""
    grams = sequence_hashes(words, min(ANCHOR_WORDS, window))
    span = window - min(ANCHOR_WORDS, window) + 1
    count = len(grams) - span + 1
    if count <= 0:
        return np.empty(0, np.int64)
    anchors = grams[:count]
    for i in range(1, span):
        anchors = np.minimum(anchors, grams[i:i + count])
    return anchors.view(np.int64)


def _stretches(chosen: np.ndarray) -> list[tuple[int, int]]:
    """(first, past last) of each run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], chosen, [False]]).astype(np.int8)))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist()))


def _anchor_rows(docs: DataFrame, window: int) -> DataFrame:
    def run(frames):
        for frame in blocks(frames):
            anchors = [np.unique(window_anchors(w, window)) for w in word_hashes([text_bytes(t) for t in frame["text"]])]
            yield pd.DataFrame({"anchor": np.concatenate(anchors), "doc_id": np.repeat(frame["doc_id"].values, [len(a) for a in anchors])})

    return map_batches(docs.select("doc_id", "text"), run, f"anchor long, doc_id {docs.schema['doc_id'].dataType.simpleString()}")


CUT = "reference {0}, share int, doc_id {0}, copy long, is_reference boolean, starts array<int>, passages array<string>"


def _cut(rows: DataFrame, window: int) -> DataFrame:
    """The passages of each text around its recurring anchors: its own (as a reference), and those it shares with each reference."""
    def run(frames):
        for frame in blocks(frames):
            out = []
            texts = [text_bytes(t) for t in frame["text"]]
            for doc, copy, shares, own, shared, text, hashed in zip(
                    frame["doc_id"], frame["copy"], frame["shares"], frame["own"], frame["shared"], texts, word_hashes(texts)):
                words, found = text.split(), window_anchors(hashed, window)

                def passages(anchors):
                    stretches = _stretches(np.isin(found, anchors))
                    return [a for a, _ in stretches], [b" ".join(words[a:b + window - 1]).decode("utf-8", "surrogatepass") for a, b in stretches]

                if own is not None and shares:
                    out.append((doc, int(shares), doc, copy, True, *passages(own)))
                for one in shared if shared is not None else ():
                    out.append((one["reference"], one["share"], doc, copy, False, *passages(one["anchors"])))
            yield pd.DataFrame(out, columns=["reference", "share", "doc_id", "copy", "is_reference", "starts", "passages"])

    cut = map_batches(rows, releasing(run), CUT.format(rows.schema["doc_id"].dataType.simpleString()))
    # One copy of a reference's own passages for each share of the documents that it is compared with.
    share = F.explode(F.when(F.col("is_reference"), F.sequence(F.lit(0), F.col("share") - 1)).otherwise(F.array("share")))
    return cut.select(*[share.alias("share") if c == "share" else c for c in cut.columns])


def _match(rows: DataFrame, window: int) -> DataFrame:
    """Stream passages ordered by reference: first the reference's own, then those of later documents."""
    def run(frames):
        automaton = share = known = None
        for frame in blocks(frames):
            out = []
            for reference, part, doc, copy, is_reference, starts, passages in frame.itertuples(index=False, name=None):
                hashed = list(word_hashes([text_bytes(p) for p in passages]))
                if is_reference:
                    # Rows that repeat the reference's id add to its passages.
                    known = [*(known if share == (reference, part) else ()), *(h.tolist() for h in hashed)]
                    automaton, share = None, (reference, part)
                    continue
                if not hashed:  # another text of the same id shares the anchors
                    continue
                automaton = automaton or SuffixAutomaton(known)
                spans, places, hashes = [], [], []
                for start, words in zip(starts, hashed):
                    lengths = np.array(automaton.matching_statistics(words.tolist()))
                    repeated = lengths[window - 1:] >= window
                    spans += [start + place for stretch in _stretches(repeated) for place in stretch]
                    left = np.flatnonzero(~repeated)
                    places.append(start + left)
                    hashes.append(sequence_hashes(words, window)[left].view(np.int64))
                out.append((doc, copy, spans, np.concatenate(places).astype(np.int32), np.concatenate(hashes)))
            yield pd.DataFrame(out, columns=["doc_id", "copy", "spans", "open", "hashes"])

    return map_batches(rows, releasing(run), f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, copy long, spans array<int>, "
                       "open array<int>, hashes array<long>")


def _kept_words(spark: SparkSession, window: int):
    """A function of (text, spans): what is left without the words of the windows in spans (pairs: first, past last)."""
    ship_package(spark)

    @F.pandas_udf("n_words long, n_removed long, kept_text string")
    def kept(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for text, pairs in zip(texts, spans):
            words = text_bytes(text).split()
            left = words
            if pairs is not None and len(pairs):
                keep = np.ones(len(words), bool)
                for a, b in np.asarray(pairs).reshape(-1, 2):
                    keep[a:b + window - 1] = False
                left = [words[i] for i in np.flatnonzero(keep)]
            out.append((len(words), len(words) - len(left), b" ".join(left).decode("utf-8", "surrogatepass")))
        return pd.DataFrame(out, columns=["n_words", "n_removed", "kept_text"])

    return kept


def repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Repeated windows of each text: doc_id, copy (hash of the text), spans.

    ``docs`` has doc_id, text and copy. Texts of fewer than ``window`` words
    and rows without a doc_id neither repeat nor are repeated.
    """
    named = docs.where("doc_id is not null and text is not null")
    anchors = _anchor_rows(named, window)
    recurring = materialize(
        anchors.groupBy("anchor").agg(F.min("doc_id").alias("reference"), F.max("doc_id").alias("last")).where("reference < last"), "anchors")
    pairs = materialize(anchors.join(recurring.select("anchor", "reference"), "anchor").where("doc_id > reference")
                        .groupBy("reference", "doc_id").agg(F.collect_set("anchor").alias("anchors")), "pairs")
    shares = pairs.groupBy("reference").agg(F.ceil(F.count("*") / DOCUMENTS_PER_SHARE).cast("int").alias("shares"))
    own = recurring.groupBy("reference").agg(F.collect_list("anchor").alias("own")).join(shares, "reference")
    # A document has at most as many references as anchors.
    shared = pairs.join(shares, "reference").groupBy("doc_id").agg(F.collect_list(F.struct(
        "reference", F.pmod(F.xxhash64("doc_id"), F.col("shares")).cast("int").alias("share"), "anchors")).alias("shared"))
    wanted = own.withColumnRenamed("reference", "doc_id").join(shared, "doc_id", "full")
    cuts = _cut(named.join(wanted, "doc_id").select("doc_id", "copy", "text", "shares", "own", "shared"), window)
    rows = cuts.repartition("reference", "share").sortWithinPartitions("reference", "share", F.desc("is_reference"))
    matched = materialize(_match(rows, window), "matched")

    left_open = matched.select("doc_id", "copy", F.explode(F.arrays_zip("open", "hashes")).alias("w")).select(
        "doc_id", "copy", F.col("w.open").alias("at"), F.col("w.hashes").alias("hash"))
    first = left_open.groupBy("hash").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    settled = left_open.join(first.select("hash", "first"), "hash").where("doc_id > first").select(
        "doc_id", "copy", F.array(F.col("at"), F.col("at") + 1).alias("spans"))
    return matched.where("size(spans) > 0").select("doc_id", "copy", "spans").unionByName(settled).groupBy("doc_id", "copy").agg(
        F.flatten(F.collect_set("spans")).alias("spans"))


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Each text without the passages that stand in a document of smaller id.

    Words are runs of anything but ASCII white space. A word goes if a window
    of ``window`` words around it also occurs in such a document; windows are
    judged on the input. Returns doc_id, n_words, n_removed and kept_text (the
    words left, joined by a space), one row per input row; a null text has no
    words. Rows that repeat a doc_id don't repeat each other.
    """
    return _cleaned(docs, window).select("row.doc_id", "found.*")


def _cleaned(docs: DataFrame, window: int) -> DataFrame:
    """Each row whole (``row``) with what is left of its text (``found``)."""
    rows = with_row(docs, doc_id=F.col("doc_id"), text=F.col("text"), copy=F.xxhash64("text"))
    spans = repeated_spans(rows.drop("row"), window)
    kept = _kept_words(docs.sparkSession, window)
    return rows.join(spans, ["doc_id", "copy"], "left").select("row", kept("text", "spans").alias("found"))


def drop_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows with repeated passages cut from ``text`` (and ``n_chars``, if there, counted anew).

    Texts without any are unchanged, rows of which nothing is left go.
    """
    rows = _cleaned(docs, window).where("found.n_removed = 0 or found.n_removed < found.n_words")
    text = F.when(F.col("found.n_removed") > 0, F.col("found.kept_text")).otherwise(F.col("row.text"))
    changed = {"text": text, "n_chars": F.length(text).cast(docs.schema["n_chars"].dataType) if "n_chars" in docs.columns else None}
    return rows.select(*[changed[c].alias(c) if c in changed else F.col("row").getField(c).alias(c) for c in docs.columns])


@query
def unrepeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without repeated passages of 13 words or more; counts and a digest of what is kept."""
    return remove_repeats(spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
