"""Best-fit packing of tokenized documents into sequences of fixed length.

Pieces and gaps are matched in sorted order. Since lengths are whole numbers up
to the sequence length, that order is held as a count for each length, and a
sweep from the longest to the shortest moves all pieces of one length at a
time: they take the gaps that fit most closely (the successor in the order of
gaps), the pieces' ranks decide which piece gets which gap, and the gaps left
over are put back in order before the next sweep. Spark tokenizes the pieces,
ranks them within their length and places each by its rank. What the driver
sees is bounded by the sequence length, not by the corpus.
"""

from __future__ import annotations

import base64
import bisect
import os
import zlib
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from studyflow.llm.batches import blocks, map_batches, releasing
from studyflow.llm.bpe import SPLIT_PATTERN, read_ranks
from studyflow.session import materialize, query
from studyflow.sources.tables import table_path

SEQUENCE_LENGTH = 1024
END_TOKEN = 2
MAX_BROADCAST_ROWS = 1_000_000
LONG_SPACE = 100_000  # the split pattern steps back over white space, which the library allows for under a million characters
LONG_SPACES = regex.compile(rf"\s{{{LONG_SPACE},}}+")


@lru_cache(maxsize=2)
def _encoding(rank_file: bytes, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """The tokenizer of a rank file, built once in each Python process."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
    return tiktoken.Encoding("packing", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def encode_text(text: str, rank_file: bytes) -> np.ndarray:
    """Token ids of a text of any length; names of special tokens are ordinary text.

    A long run of white space is merged as the one piece that the split pattern
    makes of it: all of it at the end of a text, else all but its last character.
    """
    parts, at = [], 0
    for run in LONG_SPACES.finditer(text) if len(text) >= LONG_SPACE else ():
        end = run.end() - (run.end() < len(text))
        parts += [_encoding(rank_file).encode_to_numpy(text[at:run.start()], disallowed_special=()),
                  _encoding(rank_file, r"\s+").encode_to_numpy(text[run.start():end], disallowed_special=())]
        at = end
    rest = _encoding(rank_file).encode_to_numpy(text[at:], disallowed_special=())
    return np.concatenate([*parts, rest]) if parts else rest


def tokenize_pieces(docs: DataFrame, ranks_path: str, length: int = SEQUENCE_LENGTH, end_token: int = END_TOKEN,
                    key: str = "doc_id", text: str = "text", keep_ids: bool = False) -> DataFrame:
    """Token ids of each text, closed by ``end_token`` and cut into pieces of at most ``length``.

    All pieces of a text but the first are full, so that only one can leave a
    gap. A null or empty text is one piece that holds the end token alone.
    Columns: ``key``, piece, start, length, ids_crc32, the piece's running
    ``number`` among those of its length in its ``part`` of the input, and ids
    if ``keep_ids``. Repeated rows give pieces of their own.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def run(frames):
        seen = np.zeros(length + 1, np.int64)
        part = TaskContext.get().partitionId()
        for frame in blocks(frames):
            out = []
            for name, text in zip(frame["key"], frame["text"]):
                ids = np.append(encode_text(text or "", shared.value), end_token).astype("<u4")
                cuts = [0, *range(len(ids) % length or length, len(ids), length), len(ids)]
                for piece, (start, end) in enumerate(zip(cuts, cuts[1:])):
                    size = end - start
                    row = (name, piece, start, size, zlib.crc32(ids[start:end].tobytes()), part, int(seen[size]))
                    out.append((*row, ids[start:end].astype("i4")) if keep_ids else row)
                    seen[size] += 1
            columns = ["key", "piece", "start", "length", "ids_crc32", "part", "number"] + ["ids"] * keep_ids
            yield pd.DataFrame(out, columns=columns)

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = (f"key {rows.schema['key'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long, "
              "part int, number long" + ", ids array<int>" * keep_ids)
    return map_batches(rows, releasing(run), schema).withColumnRenamed("key", key)


def plan_places(counts: dict[int, int], capacity: int = SEQUENCE_LENGTH) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit places for ``counts`` pieces of each length.

    A row (length, first_rank, pieces, first_sequence, per_sequence, offset)
    places the pieces of that length ranked from ``first_rank`` on, putting
    ``per_sequence`` of them side by side in each sequence from
    ``first_sequence`` on.
    """
    places = []
    gaps: dict[int, list[tuple[int, int]]] = {}  # size of the gap: runs of sequences (first, how many)
    sizes: list[int] = []  # the same sizes in order
    opened = 0

    def leave(size: int, first: int, many: int) -> None:
        if size and many:
            if size not in gaps:
                gaps[size] = []
                bisect.insort(sizes, size)
            gaps[size].append((first, many))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect.bisect_left(sizes, length)
            if at < len(sizes):
                size = sizes[at]
                first, many = gaps[size].pop()
                if not gaps[size]:
                    del gaps[size], sizes[at]
            else:
                size, first, many = capacity, opened, -(-left // (capacity // length))
                opened += many
            fit = min(size // length, left)
            used = min(many, left // fit)
            places.append((length, rank, used * fit, first, fit, capacity - size))
            rank, left = rank + used * fit, left - used * fit
            leave(size - fit * length, first, used)
            leave(size, first + used, many - used)
    return places


def pack(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces (see ``tokenize_pieces``).

    ``pieces`` must be a written table, so that every read gives the same
    numbers. An empty table gives an empty result.
    """
    spark = pieces.sparkSession
    by_part = materialize(pieces.groupBy("part", "length").agg(F.count("*").alias("here")), "by-part")
    order = Window.partitionBy("length").orderBy("part")
    before = by_part.withColumn("before", F.sum("here").over(order) - F.col("here"))
    counts = {r["length"]: r["n"] for r in by_part.groupBy("length").agg(F.sum("here").alias("n")).collect()}
    places = spark.createDataFrame(
        plan_places(counts, capacity),
        "length long, first_rank long, pieces long, first_sequence long, per_sequence long, first_offset long")
    if by_part.count() <= MAX_BROADCAST_ROWS:  # else the pieces are shuffled, ids included
        before = F.broadcast(before)
    ranked = pieces.join(before.drop("here"), ["part", "length"]).withColumn("rank", F.col("before") + F.col("number"))
    nth = F.col("rank") - F.col("first_rank")
    placed = ranked.join(F.broadcast(places), "length").where((nth >= 0) & (nth < F.col("pieces")))
    return placed.select(
        *[pieces[c] for c in pieces.columns if c not in ("part", "number", "length")], ranked["length"],
        (F.col("first_sequence") + F.floor(nth / F.col("per_sequence"))).alias("sequence_id"),
        (F.col("first_offset") + nth % F.col("per_sequence") * F.col("length")).alias("offset"))


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, keep_ids: bool = False) -> DataFrame:
    """Tokenize and pack whole documents, one row per piece."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack(materialize(tokenize_pieces(docs, path, keep_ids=keep_ids), "pieces"))


@query
def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document packed into sequences of 1,024 tokens."""
    return pack_documents(spark.read.parquet(table_path(data_dir, "documents"))).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
