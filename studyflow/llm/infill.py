"""Fill-in-the-middle examples: a text cut in three, with its middle moved to the end.

Where a text may be cut is a set of byte offsets, kept in containers of 65,536
offsets each. A container is a list of offsets, a bitmap or a list of runs,
whichever is smallest, so plain ASCII takes a few bytes whatever its length.
Running totals over the containers lead to the one that holds the k-th offset.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studyflow.llm.batches import blocks, map_batches
from studyflow.llm.words import IS_SPACE
from studyflow.session import query
from studyflow.sources.tables import table_path

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
CONTAINER_OFFSETS = 1 << 16
ONES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).sum(axis=1)


class Offsets:
    """A few offsets, as they are."""

    def __init__(self, member: np.ndarray):
        self.values = np.flatnonzero(member).astype(np.uint16)

    def select(self, k: int) -> int:
        return int(self.values[k])


class Bitmap:
    """One bit for each possible offset."""

    def __init__(self, member: np.ndarray):
        self.bits = np.packbits(member)

    def select(self, k: int) -> int:
        totals = np.cumsum(ONES[self.bits])
        byte = int(np.searchsorted(totals, k, side="right"))
        before = int(totals[byte - 1]) if byte else 0
        return byte * 8 + int(np.flatnonzero(np.unpackbits(self.bits[byte:byte + 1]))[k - before])


class Runs:
    """Runs of neighbouring offsets, with how many offsets come before each run."""

    def __init__(self, starts: np.ndarray, ends: np.ndarray):
        self.starts = starts
        self.before = np.concatenate([[0], np.cumsum(ends - starts)[:-1]])

    def select(self, k: int) -> int:
        run = int(np.searchsorted(self.before, k, side="right")) - 1
        return int(self.starts[run] + k - self.before[run])


def container(member: np.ndarray) -> Offsets | Bitmap | Runs:
    """The smallest container for the offsets where ``member`` is true."""
    edges = np.flatnonzero(member[1:] != member[:-1]) + 1
    edges = np.concatenate([[0] if member[0] else [], edges, [len(member)] if member[-1] else []]).astype(np.int64)
    sizes = {"runs": 2 * len(edges), "offsets": 2 * np.count_nonzero(member), "bitmap": len(member) // 8 + 1}
    best = min(sizes, key=sizes.get)
    return Runs(edges[::2], edges[1::2]) if best == "runs" else Offsets(member) if best == "offsets" else Bitmap(member)


class BoundarySet:
    """The offsets where ``member`` is true; ``select(k)`` is the k-th of them, from 0."""

    def __init__(self, member: np.ndarray):
        parts = [member[at:at + CONTAINER_OFFSETS] for at in range(0, len(member), CONTAINER_OFFSETS)]
        self.containers = [container(part) for part in parts]
        self.totals = np.cumsum([np.count_nonzero(part) for part in parts])

    def __len__(self) -> int:
        return int(self.totals[-1])

    def select(self, k: int) -> int:
        at = int(np.searchsorted(self.totals, k, side="right"))
        return at * CONTAINER_OFFSETS + self.containers[at].select(k - (int(self.totals[at - 1]) if at else 0))


def between_characters(data: np.ndarray) -> np.ndarray:
    """Offsets before each code point of UTF-8 text and at its end."""
    return np.append((data & 0xC0) != 0x80, True)


def between_words(data: np.ndarray) -> np.ndarray:
    """The start and end of a text and the offsets before each word; words end at ASCII white space."""
    space = np.concatenate([[True], IS_SPACE[data]])
    member = np.append(space[:-1] & ~space[1:], True)
    member[0] = True
    return member


def arrange(text: bytes, draws: tuple[int, int, int, int], boundaries: Callable, plain_percent: int,
            suffix_first_percent: int) -> tuple:
    """Units in the text, form, units in prefix and middle, and the text in that form."""
    places = BoundarySet(boundaries(np.frombuffer(text, np.uint8)))
    units = len(places) - 1
    marked = any(mark.encode() in text for mark in (PREFIX, SUFFIX, MIDDLE))
    if not text or marked or draws[2] % 100 >= 100 - plain_percent:
        return units, "plain", None, None, text
    first, second = sorted(draw % (units + 1) for draw in draws[:2])
    a, b = places.select(first), places.select(second)
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if draws[3] % 100 < suffix_first_percent:
        form, parts = "spm", (SUFFIX.encode(), suffix, PREFIX.encode(), prefix, MIDDLE.encode(), middle)
    else:
        form, parts = "psm", (PREFIX.encode(), prefix, SUFFIX.encode(), suffix, MIDDLE.encode(), middle)
    return units, form, first, second - first, b"".join(parts)


def fill_in_middle(docs: DataFrame, keep: list[str] | None = None, seed: int = 1, boundaries: Callable = between_characters,
                   plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """Each text as a training example, beside the columns named in ``keep`` (default: doc_id).

    Adds ``units`` (code points, or words with ``between_words``), ``form``,
    ``prefix_units``, ``middle_units`` and ``output``. Forms are ``psm``
    (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) and ``plain``: the
    text as it is, for ``plain_percent`` of the texts, for empty ones and for
    those that hold a mark. Both cuts depend on ``seed`` and doc_id alone, so
    repeated rows are cut alike. A null text counts as empty, a null doc_id as
    an id of no digits.
    """
    keep = ["doc_id"] if keep is None else keep
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    rows = docs.select(
        F.struct(*keep).alias("row"), F.coalesce("text", F.lit("")).cast("binary").alias("text"), digest.alias("digest"))
    rows = rows.select("row", "text", *[
        F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("long").alias(f"draw_{i}") for i in range(4)])

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in blocks(frames):
            draws = zip(*(block[f"draw_{i}"].tolist() for i in range(4)))
            made = [arrange(text, draw, boundaries, plain_percent, suffix_first_percent)
                    for text, draw in zip(block["text"], draws)]
            out = pd.DataFrame(made, columns=["units", "form", "prefix_units", "middle_units", "output"])
            out = out.astype({"prefix_units": "Int64", "middle_units": "Int64"})
            yield pd.concat([block[["row"]].reset_index(drop=True), out], axis=1)

    row = rows.schema["row"].dataType.simpleString()
    made = map_batches(rows, run, f"row {row}, units long, form string, prefix_units long, middle_units long, output binary")
    return made.select("row.*", "units", "form", "prefix_units", "middle_units", F.col("output").cast("string").alias("output"))


def restore(output: Column, form: Column) -> Column:
    """The text that an output of ``fill_in_middle`` was made from."""
    def between(start: str, end: str | None) -> Column:
        head = output if end is None else F.substring_index(output, end, 1)
        return F.substring_index(head, start, -1)

    return (F.when(form == "psm", F.concat(between(PREFIX, SUFFIX), between(MIDDLE, None), between(SUFFIX, MIDDLE)))
            .when(form == "spm", F.concat(between(PREFIX, MIDDLE), between(MIDDLE, None), between(SUFFIX, PREFIX)))
            .otherwise(output))


@query
def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle example: where it was cut, and digests of the example and the text rebuilt from it."""
    made = fill_in_middle(spark.read.parquet(table_path(data_dir, "documents")))
    return made.select(
        "doc_id", F.col("units").alias("n"), "form", F.col("prefix_units").alias("prefix_chars"),
        F.col("middle_units").alias("middle_chars"), F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
