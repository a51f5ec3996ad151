"""Nearest neighbours along shifted space-filling curves.

Each ordering projects the vectors at random, shifts them and sorts them along
a Hilbert curve; Spark's range partitions hold that order. A query is compared
with the windows around its place in every ordering, and the results are merged
and ranked again by the exact inner product. The k-th score found so far then
bounds the rest: a block of the first curve is searched too if its ball could
still hold a nearer vector. Results are thus complete, and the curves decide
how much has to be read.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from studyflow.llm.batches import blocks, map_batches, ship_package
from studyflow.session import materialize, query
from studyflow.sources.tables import table_path

ORDERINGS = 4
WINDOW_ROWS = 512
BLOCK_ROWS = 8192
QUERY_ROWS = 8192  # queries, about, that one copy of a block is compared with
SCORES_AT_ONCE = 1 << 22
CURVE_DIMENSIONS, CURVE_BITS = 9, 7
TIE_SLICES = 64  # parts in which the ids of one vector are ranked first
FOUND = "query_node long, node long, first_id {}, score double"


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places along the Hilbert curve of integer cells below 2^bits, one row per point.

    The cells are turned bit by bit, from the highest, into the curve's own
    axes; the key interleaves the bits of the result.
    """
    axes = [column.astype(np.int64) for column in cells.T]
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for i, axis in enumerate(axes):
            upper = (axis >> bit & 1).astype(bool)
            swap = np.where(upper, 0, (axes[0] ^ axis) & low)
            axes[0] = np.where(upper, axes[0] ^ low, axes[0] ^ swap)
            if i:
                axes[i] = axis ^ swap
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    turn = np.zeros(len(cells), np.int64)
    for bit in range(bits - 1, 0, -1):
        turn = np.where(axes[-1] >> bit & 1, turn ^ ((1 << bit) - 1), turn)
    keys = np.zeros(len(cells), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | ((axis ^ turn) >> bit & 1)
    return keys


def ordering_keys(vectors: np.ndarray, ordering: int) -> np.ndarray:
    """Curve keys of the directions of the vectors in one of the shifted orderings."""
    random = np.random.Generator(np.random.PCG64([17, ordering]))
    directions = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    axes = np.linalg.qr(random.normal(size=(vectors.shape[1], min(CURVE_DIMENSIONS, vectors.shape[1]))))[0]
    spread = 3 / np.sqrt(vectors.shape[1])  # most projections of a direction lie within
    cells = (np.clip(directions @ axes / spread, -1, 1) + 1) / 3 + random.random(axes.shape[1]) / 3
    return hilbert_keys(np.minimum((cells * (1 << CURVE_BITS)).astype(np.int64), (1 << CURVE_BITS) - 1), CURVE_BITS)


def nearest(queries: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query the indexes and scores of its k best rows, ties to smaller ids."""
    out = []
    step = max(1, SCORES_AT_ONCE // len(rows))
    for at in range(0, len(queries), step):
        for scores in queries[at:at + step] @ rows.T:
            best = np.flatnonzero(scores >= np.partition(scores, -k)[-k]) if len(scores) > k else np.arange(len(scores))
            best = best[np.lexsort((ids[best], -scores[best]))[:k]]
            out.append((best, scores[best]))
    return out


def _search(frame: pd.DataFrame, k: int) -> pd.DataFrame:
    """Compare the queries of a group with its members, unless the members' ball is too far for the query."""
    asked = frame["floor"].notna().values
    if asked.all() or not asked.any():
        return pd.DataFrame(columns=["query_node", "node", "first_id", "score"])
    rows, queries = (np.stack(frame["vector"][side].values).astype(float) for side in (~asked, asked))
    centre = rows.mean(axis=0)
    radius = np.linalg.norm(rows - centre, axis=1).max()
    reach = queries @ centre + radius * np.linalg.norm(queries, axis=1)
    near = reach * (1 + 1e-9) + 1e-9 >= frame["floor"].values[asked]
    nodes, ids, names = frame["node"].values[~asked], frame["first_id"].values[~asked], frame["node"].values[asked][near]
    found = nearest(queries[near], rows, ids, k)
    chosen = np.concatenate([best for best, _ in found] or [np.empty(0, int)])
    return pd.DataFrame({
        "query_node": np.repeat(names, [len(best) for best, _ in found]),
        "node": nodes[chosen], "first_id": ids[chosen],
        "score": np.concatenate([scores for _, scores in found] or [np.empty(0)])})


def _usable(rows: DataFrame) -> DataFrame:
    """The rows with a usable vector, as doubles, and its digest ``print``."""
    vector = F.transform("vector", lambda x: x.cast("double"))
    sound = rows.where("vec_id is not null and vector is not null and size(vector) > 0").withColumn("vector", vector).where(
        F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0))
    # Zeros of either sign are equal.
    return sound.withColumn("vector", F.transform("vector", lambda x: x + 0.0)).withColumn("print", F.sha2(F.array_join("vector", ","), 256))


def _distinct_vectors(rows: DataFrame, k: int) -> DataFrame:
    """One row per distinct usable vector: node, first_id, its k + 1 smallest ids, vector and its length ``size``."""
    keyed = _usable(rows)
    part = Window.partitionBy("print", F.pmod(F.xxhash64("vec_id"), F.lit(TIE_SLICES))).orderBy("vec_id")
    whole = Window.partitionBy("print").orderBy("vec_id")
    few = keyed.select("print", "vec_id").distinct().withColumn("at", F.row_number().over(part)).where(F.col("at") <= k + 1)
    few = few.withColumn("at", F.row_number().over(whole)).where(F.col("at") <= k + 1)
    ids = few.groupBy("print").agg(F.min("vec_id").alias("first_id"), F.sort_array(F.collect_list("vec_id")).alias("ids"))
    vectors = keyed.groupBy("print").agg(F.first("vector").alias("vector"))
    return vectors.join(ids, "print").withColumn("size", F.size("vector")).withColumn("node", F.monotonically_increasing_id())


def _places(nodes: DataFrame) -> DataFrame:
    """Place of every node among those of its size in every ordering: size, ordering, node, place (from 0, without gaps)."""
    def run(frames):
        for frame in blocks(frames, 5000):
            for size, alike in frame.groupby("size"):
                vectors = np.stack(alike["vector"].values).astype(float)
                for ordering in range(ORDERINGS):
                    yield pd.DataFrame({"size": size, "ordering": ordering, "key": ordering_keys(vectors, ordering), "node": alike["node"]})

    keyed = map_batches(nodes.select("size", "node", "vector"), run, "size int, ordering int, key long, node long")
    order = ["size", "ordering", "key", "node"]
    rows = materialize(keyed.repartitionByRange(*order).sortWithinPartitions(*order)
                       .withColumn("at", F.monotonically_increasing_id()).drop("key"), "curves")
    # An id holds the partition's number above its low 33 bits.
    rows = rows.withColumn("part", F.shiftright("at", 33))
    parts = rows.groupBy("size", "ordering", "part").agg(F.count("*").alias("n"), F.min("at").alias("first"))
    before = F.sum("n").over(Window.partitionBy("size", "ordering").orderBy("part")) - F.col("n")
    return rows.join(parts.select("size", "ordering", "part", "first", before.alias("before")), ["size", "ordering", "part"]).select(
        "size", "ordering", "node", (F.col("before") + F.col("at") - F.col("first")).alias("place"))


def _best(found: DataFrame, by: str, order: list[Column], k: int) -> DataFrame:
    return found.withColumn("rank", F.row_number().over(Window.partitionBy(by).orderBy(*order))).where(F.col("rank") <= k)


def nearest_neighbours(rows: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` rows of largest inner product for every row of (vec_id, vector) that ``is_query`` picks.

    Returns query_id, rank (from 1), vec_id and score, nearest first, ties to
    the smaller vec_id; a query never finds its own id. Vectors that are null,
    empty, zero or hold a null or non-finite component take no part. Vectors of
    different lengths have no inner product, so each length is searched on its
    own. Repeated rows count once.
    """
    ship_package(rows.sparkSession)
    nodes = materialize(_distinct_vectors(rows, k), "vectors")
    member = nodes.select(F.explode("ids").alias("vec_id"), "node")
    # A query's vector may have more ids than are kept, so queries find their node by the vector itself.
    asked = _distinct_vectors(rows.where(is_query), 0).select("print").join(nodes, "print").select("size", "node", "first_id", "vector")
    asked = materialize(asked, "queries")
    places = materialize(_places(nodes), "places")

    def search(blocks_of: DataFrame, visits: DataFrame, slices: int = 1) -> DataFrame:
        """Compare queries with the blocks they visit; each slice of the queries gets its own copy of a block."""
        held = blocks_of.join(nodes.select("node", "first_id", "vector"), "node").withColumn("floor", F.lit(None).cast("double"))
        held = held.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))
        seen = visits.join(asked, "node").withColumn("slice", F.pmod(F.xxhash64("node"), F.lit(slices)).cast("int"))
        columns = ["size", "ordering", "block", "slice", "node", "first_id", "vector", "floor"]
        return held.select(columns).unionByName(seen.select(columns)).groupBy("size", "ordering", "block", "slice").applyInPandas(
            lambda frame: _search(frame, k + 1), FOUND.format(rows.schema["vec_id"].dataType.simpleString()))

    def merged(found: DataFrame) -> DataFrame:
        """Each pair once: its score can differ in the last bit between groups."""
        return found.groupBy("query_node", "node", "first_id").agg(F.max("score").alias("score"))

    order = [F.desc("score"), F.asc("first_id")]
    block = F.floor(F.col("place") / WINDOW_ROWS)
    windows = places.select("size", "ordering", "node", block.alias("block"))
    around = windows.join(asked.select("node"), "node").select(
        "ordering", "node", F.explode(F.sequence(F.col("block") - 1, F.col("block") + 1)).alias("block"),
        F.lit(float("-inf")).alias("floor"))
    found = materialize(_best(merged(search(windows, around)), "query_node", order, k + 1), "windows")

    floors = found.groupBy(F.col("query_node").alias("node")).agg(
        F.when(F.count("*") > k, F.min("score")).otherwise(float("-inf")).alias("floor"))
    curve = places.where("ordering = 0").select("size", "ordering", "node", F.floor(F.col("place") / BLOCK_ROWS).alias("block"))
    last = curve.groupBy("size").agg(F.max("block").alias("last"))
    everywhere = floors.join(asked.select("node", "size"), "node").join(last, "size").select(
        F.lit(0).alias("ordering"), "node", "floor", F.explode(F.sequence(F.lit(0).cast("long"), "last")).alias("block"))
    slices = max(1, -(-asked.count() // QUERY_ROWS))
    found = merged(found.drop("rank").unionByName(search(curve, everywhere, slices)))

    by_id = [F.desc("score"), F.asc("vec_id")]
    candidates = _best(_best(found, "query_node", order, k + 1).drop("rank").join(member, "node"), "query_node", by_id, k + 1)
    wanted = _usable(rows.where(is_query)).select(F.col("vec_id").alias("query_id"), "print").distinct().join(nodes.select("print", F.col("node").alias("query_node")), "print")
    return _best(wanted.join(candidates.drop("rank", "node", "first_id"), "query_node").where("vec_id != query_id"), "query_id", by_id, k).select(
        "query_id", "rank", "vec_id", "score")


@query
def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest rows of every twentieth embedding."""
    rows = spark.read.parquet(table_path(data_dir, "embeddings")).select("vec_id", F.col("embedding").alias("vector"))
    return nearest_neighbours(rows, F.col("vec_id") % 20 == 0)
