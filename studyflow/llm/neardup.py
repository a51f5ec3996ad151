"""Near-duplicate documents by min-max hashing.

Each permutation of the shingle hashes keeps its smallest and its largest
value, so a signature needs half as many permutations. Signatures are cut into
bands; documents that share a band's key are candidates. Equal shingle sets
form one class before anything is compared. Within a bucket of candidates a few
leaders are compared with the rest, links are confirmed on the full sets, and
only members that are still in different components and share enough shingles
go on, against 64 times as many leaders: groups of copies collapse at once,
and no pair that could be a link is left out.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from studyflow.llm.batches import blocks, map_batches, releasing, text_bytes, with_row
from studyflow.llm.components import connected_components
from studyflow.llm.words import mix, sequence_hashes, word_hashes
from studyflow.session import materialize, query
from studyflow.sources.tables import table_path

PERMUTATIONS = 64
BANDS = 32  # of four values: a pair at similarity 0.8 shares no band with probability 5e-8
_random = np.random.Generator(np.random.PCG64(11))
MULTIPLIERS = _random.integers(0, 2**63, PERMUTATIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SHIFTS = _random.integers(0, 2**63, PERMUTATIONS, dtype=np.uint64)
SET_COLUMNS = 4096  # shingles permuted at once
PARTIES = 62  # groups of sets that a member is compared with at once, one bit each
PARTY = f"cast(pmod(xxhash64(node), {PARTIES}) as int)"


def shingle_set(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of the word shingles; a shorter text is one shingle."""
    if 0 < len(words) < width:
        return sequence_hashes(words, len(words)) ^ np.uint64(len(words))
    return np.unique(sequence_hashes(words, width))


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """Keys of the signature's bands."""
    low = np.full(PERMUTATIONS, 2**64 - 1, np.uint64)
    high = np.zeros(PERMUTATIONS, np.uint64)
    for at in range(0, len(shingles), SET_COLUMNS):
        permuted = (shingles[None, at:at + SET_COLUMNS] ^ SHIFTS[:, None]) * MULTIPLIERS[:, None]
        low = np.minimum(low, permuted.min(axis=1))
        high = np.maximum(high, permuted.max(axis=1))
    # A band never holds both ends of one permutation.
    signature = np.concatenate([low, np.roll(high, 1)]).reshape(-1, BANDS)
    keys = np.arange(BANDS, dtype=np.uint64)
    for row in signature:
        keys = mix(keys * np.uint64(31) + row)
    return keys


def _sets(frame: pd.DataFrame, width: int):
    hashed = word_hashes([text_bytes(t).lower() for t in frame["text"]])
    return (shingle_set(words, width) for words in hashed)


def _signatures(docs: DataFrame, width: int) -> DataFrame:
    def run(frames):
        for frame in blocks(frames):
            out = []
            for name, copy, shingles in zip(frame["doc_id"], frame["copy"], _sets(frame, width)):
                sums = [int(mix(shingles + np.uint64(salt)).sum(dtype=np.uint64)) for salt in (1, 2)]
                fingerprint = b"".join(s.to_bytes(8, "little") for s in sums)
                out.append((name, copy, len(shingles), fingerprint, band_keys(shingles).view(np.int64) if len(shingles) else None))
            yield pd.DataFrame(out, columns=["doc_id", "copy", "n_shingles", "fingerprint", "bands"])

    return map_batches(docs, releasing(run), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, copy long, n_shingles long, "
                       "fingerprint binary, bands array<long>")


def _shingles(rows: DataFrame, width: int) -> DataFrame:
    def run(frames):
        for frame in blocks(frames):
            yield pd.DataFrame({"node": frame["node"], "shingles": [s.view(np.int64) for s in _sets(frame, width)]})

    return map_batches(rows, releasing(run), "node long, shingles array<long>")


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets overlap enough."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("right"))
    both = pairs.join(right, "b").join(left, "a")
    # Counted in a projection of its own, so that the sets are compared once.
    counted = both.select("a", "b", (F.size("left") + F.size("right")).alias("sizes"),
                          F.explode(F.array(F.size(F.array_intersect("left", "right")))).alias("common"))
    return counted.where(100 * F.col("common") >= percent * (F.col("sizes") - F.col("common"))).select("a", "b")


def _undecided(members: DataFrame) -> DataFrame:
    """The members of buckets that hold more than one component."""
    spread = members.groupBy("bucket").agg(F.min("root").alias("low_root"), F.max("root").alias("high_root")).where("low_root < high_root")
    return materialize(members.join(spread.select("bucket"), "bucket"), "members")


def _linkable(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The members whose sets can still overlap enough with one of another component.

    All remaining sets are dealt into ``PARTIES``. No set of a party shares more
    with a member than all of that party together, so a member has no link left
    if no party's sets of other components hold enough of its shingles to fill
    ``percent`` of a union with even the smallest set that could match. This
    clears the many texts that lie just outside a large group of copies, and
    those deep inside it, without comparing them one by one. ``shared`` holds
    what each party shares with the member, ``buckets`` where it is a member.
    """
    left = sets.join(members.select("node", "root").distinct(), "node").withColumn("party", F.expr(f"shiftleft(1L, {PARTY})"))
    held = materialize(left.select("node", "root", "party", F.explode("shingles").alias("shingle")), "held")
    parties = held.groupBy("shingle", "party").agg((F.min("root") < F.max("root")).alias("mixed")).groupBy("shingle").agg(
        F.bit_or("party").alias("any"), F.bit_or(F.when(F.col("mixed"), F.col("party")).otherwise(F.lit(0))).alias("several"))
    # A party in which only the member's own component holds the shingle doesn't count.
    others = held.groupBy("shingle", "root").agg(F.bit_or("party").alias("own")).join(parties, "shingle").select(
        "shingle", "root", F.expr("(any & ~own) | several").alias("others"))
    sizes = held.join(others, ["shingle", "root"]).groupBy("node").agg(
        F.count("*").alias("size"), F.array(*[F.sum(F.getbit("others", F.lit(at))) for at in range(PARTIES)]).alias("shared"))
    smallest = F.ceil(F.col("size") * percent / 100)
    sizes = sizes.where((100 + percent) * F.array_max("shared") >= percent * (F.col("size") + smallest))
    buckets = members.groupBy("node").agg(F.collect_list("bucket").alias("buckets"))  # one for each band at most
    return materialize(members.drop("size", "shared", "buckets").join(sizes.join(buckets, "node"), "node"), "sized")


def _next_leaders(members: DataFrame, leaders: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """Pairs of the ``leaders`` heaviest members of each undecided bucket with the others, and the members left for later.

    A member's weight is how many others its buckets hold. The text that others
    were edited from shares most bands, so it comes first and links them all.
    """
    # A bounded list of each bucket's first members, gathered by partial aggregation.
    if leaders == 1:
        chosen = members.groupBy("bucket").agg(F.max(F.struct("weight", "node"))["node"].alias("leader"))
    else:
        rank = F.row_number().over(Window.partitionBy("bucket").orderBy(F.desc("weight"), "node"))
        chosen = members.select("bucket", "node", rank.alias("rank")).where(F.col("rank") <= leaders).select(
            "bucket", F.col("node").alias("leader"))
    known = members.select("bucket", F.col("node").alias("leader"), F.col("root").alias("leader_root"),
                           F.col("size").alias("leader_size"), F.col("shared").alias("leader_shared"), F.expr(PARTY).alias("leader_party"),
                           F.col("buckets").alias("leader_buckets"))
    # Once it is known what each of two shares with the other's whole party, most pairs need no comparison.
    common = F.least(F.get("shared", F.col("leader_party")), F.get("leader_shared", F.expr(PARTY)))
    # Two that share several buckets are paired in the first; it keeps them until one of them leads there.
    first = F.col("bucket") == F.array_min(F.array_intersect("buckets", "leader_buckets"))
    linkable = F.col("shared").isNull() | (((100 + percent) * common >= percent * (F.col("size") + F.col("leader_size"))) & first)
    led = chosen.join(known, ["bucket", "leader"]).withColumnRenamed("bucket", "led")
    pairs = members.join(led, (F.col("bucket") == F.col("led")) & (F.col("root") != F.col("leader_root")) & linkable).select(
        F.least("leader", "node").alias("a"), F.greatest("leader", "node").alias("b")).distinct()
    rest = members.join(chosen.withColumnRenamed("leader", "node"), ["bucket", "node"], "left_anti")
    return pairs, rest


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents whose sets of ``width``-word shingles overlap by ``percent`` of their union or more.

    Words are lower-cased (A-Z). Returns for each row doc_id, n_shingles,
    component_id (smallest doc_id that links reach) and kept (doc_id equals
    component_id). A text without words links with nothing. Rows that repeat a
    doc_id are documents of their own, and kept or dropped together; a row
    without a doc_id is kept only if its whole group has none.
    """
    return _grouped(docs, width, percent).select("doc_id", "n_shingles", "component_id", "kept")


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row of each group, that of smallest doc_id, unchanged; rows without words all stay."""
    found = _grouped(docs, width, percent)
    per_text = materialize(found.groupBy("group", "doc_id", "copy").agg(F.count("*").alias("times")), "groups")
    first = per_text.where("group is not null").groupBy("group").agg(F.min(F.struct("doc_id", "copy", "times")).alias("first"))
    chosen = first.select("first.*", F.lit(True).alias("single")).unionByName(
        per_text.where("group is null").select("doc_id", "copy", "times", F.lit(False).alias("single")))
    chosen = chosen.select(F.col("doc_id").alias("chosen_id"), F.col("copy").alias("chosen_copy"),
                           (F.col("single") & (F.col("times") > 1)).alias("repeated"))
    rows = with_row(docs, doc_id=F.col("doc_id"), copy=F.xxhash64("text")).join(
        chosen, F.col("doc_id").eqNullSafe(F.col("chosen_id")) & (F.col("copy") == F.col("chosen_copy")))
    # Only rows that repeat id and text have to meet again.
    once = rows.where("repeated").dropDuplicates(["doc_id", "copy"])
    return rows.where("not repeated").unionByName(once).select("row.*")


def _grouped(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The columns of ``near_duplicates``, a hash of the text (copy) and the group's number (null without words)."""
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("copy"))
    signed = materialize(_signatures(docs, width), "signatures")
    nodes = materialize(
        signed.where("n_shingles > 0").groupBy("fingerprint").agg(
            F.min(F.struct("doc_id", "copy")).alias("sample"), F.min("doc_id").alias("first_id"), F.first("bands").alias("bands"))
        .withColumn("node", F.monotonically_increasing_id()), "nodes")
    members = nodes.select("node", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = materialize(members.join(shared, "bucket").withColumn("root", F.col("node")), "members")
    weights = members.groupBy("node").agg(F.sum("n").alias("weight"))
    members = materialize(members.drop("n").join(weights, "node").withColumns(
        {"size": F.lit(None).cast("long"), "shared": F.lit(None).cast("array<long>"), "buckets": F.lit(None).cast("array<long>")}), "members")
    wanted = nodes.join(members.select("node").distinct(), "node").select(
        "node", F.col("sample.doc_id").alias("sample_id"), F.col("sample.copy").alias("copy"))
    texts = docs.join(wanted, docs["doc_id"].eqNullSafe(wanted["sample_id"]) & (docs["copy"] == wanted["copy"])).select("node", "text")
    sets = materialize(_shingles(texts, width).dropDuplicates(["node"]), "sets")

    roots, leaders = None, 1
    while not (members := _undecided(members)).isEmpty():
        if leaders > 1:
            members = _undecided(_linkable(members, sets, percent))
        pairs, rest = _next_leaders(members, leaders, percent)
        links = materialize(_confirm(pairs, sets, percent), "links")
        leaders *= 64
        if roots is None:
            roots = materialize(connected_components(links), "roots")
        elif not links.isEmpty():
            def root_of(column: str) -> DataFrame:
                return roots.select(F.col("node").alias(column), F.col("root").alias(f"{column}_root"))

            between = links.join(root_of("a"), "a", "left").join(root_of("b"), "b", "left").select(
                F.coalesce("a_root", "a").alias("a"), F.coalesce("b_root", "b").alias("b"))
            merged = materialize(connected_components(between), "merged")
            moved = merged.select(F.col("node").alias("root"), F.col("root").alias("new_root"))
            roots = materialize(roots.join(moved, "root", "left").select("node", F.coalesce("new_root", "root").alias("root")).unionByName(
                merged.join(roots, "node", "left_anti")), "roots")
        members = materialize(rest.drop("root").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")), "members")

    if roots is None:
        roots = nodes.select("node", F.col("node").alias("root")).limit(0)
    grouped = nodes.join(roots, "node", "left").select("fingerprint", "first_id", F.coalesce("root", "node").alias("root"))
    lowest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    found = signed.join(grouped.join(lowest, "root").select("fingerprint", "component_id", F.col("root").alias("group")), "fingerprint", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "copy", "group", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))


@query
def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, by shingles of two words."""
    return near_duplicates(spark.read.parquet(table_path(data_dir, "documents")), width=2)
