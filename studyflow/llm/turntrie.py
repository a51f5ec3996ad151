"""The trie of conversation prefixes, for edited conversations that are never written out.

An edited conversation takes its first turns from another one and goes on with
its own. A prefix's fingerprint is a sum of turn values times powers of a
multiplier, so fingerprints of runs of turns compose: the head of one
conversation and the tail of another give the fingerprint of every prefix of
the edited one by a few multiplications, without touching a text. Prefixes of
equal length and fingerprint form a node. A node's last turns are compared by
digests stored with the turns; if they are equal in every node, so are whole
prefixes, as a shorter one would differ otherwise. If not, all is repeated with
other multipliers.
"""

from __future__ import annotations

import hashlib
import random
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from studyflow.llm.batches import map_batches
from studyflow.session import materialize, query
from studyflow.sources.tables import table_path

PRIMES = (2147483647, 2147483629, 2147483587, 2147483579)  # the largest below 2^31
MAX_SHARED = 8
PATH_BLOCK = 4096
NODE = ["depth", "f0", "f1"]
TURN_SCHEMA = "conv_id long, part int, marker boolean, at long, s0 long, s1 long, b0 long, b1 long, t0 long, t1 long, bytes long"


def multipliers(attempt: int) -> tuple[int, ...]:
    draw = random.Random(attempt)
    return tuple(draw.randrange(1 << 20, prime) for prime in PRIMES)


@lru_cache(maxsize=8)
def _power_tables(base: int, prime: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to 65,535 of ``base`` and of its 65,536th power."""
    tables = []
    for b in (base, pow(base, 1 << 16, prime)):
        table = np.ones(1, np.int64)
        while len(table) < 1 << 16:
            table = np.concatenate([table, table * pow(b, len(table), prime) % prime])
        tables.append(table)
    return tuple(tables)


def powers(base: int, prime: int, exponents: np.ndarray) -> np.ndarray:
    low, high = _power_tables(base, prime)
    return low[exponents & 0xFFFF] * high[exponents >> 16] % prime


def pack(parts) -> tuple:
    """Four values below 2^31 as two 64-bit integers."""
    return parts[0] << 32 | parts[1], parts[2] << 32 | parts[3]


def unpack(first: int, second: int) -> list[int]:
    return [first >> 32, first & 0xFFFFFFFF, second >> 32, second & 0xFFFFFFFF]


def _compose(i: int, value: Column, less: Column, factor: Column, plus: Column) -> Column:
    """``(value - less) * factor + plus`` for both halves of the i-th packed integer."""
    def half(prime: int, part) -> Column:
        return ((part(value) - part(less) + prime) % prime * part(factor) % prime + part(plus)) % prime

    high = half(PRIMES[2 * i], lambda c: F.shiftright(c, 32))
    low = half(PRIMES[2 * i + 1], lambda c: c.bitwiseAND(F.lit(0xFFFFFFFF)))
    return F.shiftleft(high, 32).bitwiseOR(low)


def _fingerprint_runs(bases: tuple[int, ...]):
    """For sorted turns: place and fingerprints within the partition; a marker row last says where it ends."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, first, last, place, sums = TaskContext.get().partitionId(), None, None, 0, [0] * len(PRIMES)
        for frame in frames:
            if frame.empty:
                continue
            conv = frame["conv_id"].to_numpy()
            words = np.frombuffer(b"".join(frame["digest"]), "<u4").reshape(-1, 8)
            starts = np.flatnonzero(np.concatenate([[True], conv[1:] != conv[:-1]]))
            run_of = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(conv))))
            going_on = (run_of == 0) & (conv[0] == last)
            at = np.arange(len(conv)) - starts[run_of] + 1 + going_on * place
            after, before = [], []
            for k, prime in enumerate(PRIMES):
                terms = words[:, k].astype(np.int64) % prime * powers(bases[k], prime, at) % prime
                total = np.concatenate([[0], np.cumsum(terms)])
                total = (total[1:] - total[starts][run_of] + going_on * sums[k]) % prime
                after.append(total)
                before.append((total - terms) % prime)
            first = conv[0] if first is None else first
            last, place, sums = conv[-1], int(at[-1]), [int(total[-1]) for total in after]
            checks = np.ascontiguousarray(words[:, 4:]).view("<i8")
            yield pd.DataFrame({
                "conv_id": conv, "part": part, "marker": False, "at": at, **dict(zip(("s0", "s1"), pack(after))),
                **dict(zip(("b0", "b1"), pack(before))), "t0": checks[:, 0], "t1": checks[:, 1], "bytes": frame["bytes"].to_numpy()})
        if first is not None:
            s0, s1 = pack(sums)
            yield pd.DataFrame([(last, part, True, place, s0, s1, first, 0, 0, 0, 0)],
                               columns=[c.split()[0] for c in TURN_SCHEMA.split(", ")])

    return run


def fingerprinted_turns(conversations: DataFrame, bases: tuple[int, ...]) -> DataFrame:
    """Each turn's place in its conversation (from 1) and the fingerprints up to it (s) and before it (b).

    Turns are sorted over the cluster, so one long conversation spreads over many
    tasks. Only one row for each partition passes through the driver, to carry
    place and fingerprint over to the partitions where a conversation goes on.
    """
    spark = conversations.sparkSession
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256))
    order = ["conv_id", "turn", "digest", "tie"]
    rows = (conversations.where("conv_id is not null")
            .select("conv_id", "turn", digest.alias("digest"), F.octet_length(text).cast("long").alias("bytes"))
            .withColumn("tie", F.monotonically_increasing_id())
            .repartitionByRange(*order).sortWithinPartitions(*order).select("conv_id", "digest", "bytes"))
    turns = materialize(map_batches(rows, _fingerprint_runs(bases), TURN_SCHEMA), "turns")
    offsets, carried = [], None
    for m in sorted(turns.where("marker").collect(), key=lambda m: m.part):
        sums, place = unpack(m.s0, m.s1), m.at
        if carried and carried[0] == m.b0:
            factors = [pow(b, carried[1], p) for b, p in zip(bases, PRIMES)]
            offsets.append((m.part, *carried[:2], *pack(carried[2]), *pack(factors)))
            if m.b0 == m.conv_id:
                place += carried[1]
                sums = [(c + f * s) % p for c, f, s, p in zip(carried[2], factors, sums, PRIMES)]
        carried = (m.conv_id, place, sums)
    turns = turns.where("not marker").drop("marker")
    if not offsets:
        return turns.drop("part")
    zero = F.lit(0).cast("long")
    moved = spark.createDataFrame(offsets, "part int, conv_id long, places long, o0 long, o1 long, e0 long, e1 long")
    turns = turns.join(F.broadcast(moved), ["part", "conv_id"], "left")
    return turns.select(
        "conv_id", (F.col("at") + F.coalesce("places", zero)).alias("at"),
        *[F.when(F.col("places").isNull(), F.col(f"{c}{i}")).otherwise(
            _compose(i, F.col(f"{c}{i}"), zero, F.col(f"e{i}"), F.col(f"o{i}"))).alias(f"{c}{i}") for c in "sb" for i in (0, 1)],
        "t0", "t1", "bytes")


def edited_prefixes(turns: DataFrame, bases: tuple[int, ...], base: Column, shared: Column) -> DataFrame:
    """One row for each prefix of each edited conversation, the empty one included.

    Columns: conv_id, depth, fingerprint (f0, f1), that of the prefix one turn
    shorter (p0, p1), digest (t0, t1) and bytes of the last turn, and ``ends``
    if the conversation has no further turn.
    """
    zero = F.lit(0).cast("long")
    head = F.struct("at", "s0", "s1", "b0", "b1", "t0", "t1", "bytes")
    own = materialize(turns.groupBy("conv_id").agg(
        F.max("at").alias("size"), F.array_sort(F.collect_list(F.when(F.col("at") <= MAX_SHARED, head))).alias("turns")), "heads")
    plan = own.withColumn("shared", shared.cast("int")).withColumn("base", base).join(
        own.select(F.col("conv_id").alias("base"), F.col("turns").alias("base_turns")), "base", "left")
    plan = plan.withColumn("head", F.slice(F.coalesce("base_turns", F.slice("turns", 1, 0)), F.lit(1), F.col("shared")))
    taken, last = F.size("head"), F.element_at("head", F.size("head"))
    skipped = F.when(F.col("shared") > 0, F.get("turns", F.least("shared", F.size("turns")) - 1))
    plan = materialize(plan.select(
        "conv_id", "size", "shared", "head", taken.alias("taken"), (F.col("size") <= F.col("shared")).alias("no_tail"),
        *[F.coalesce(skipped[f"s{i}"], zero).alias(f"o{i}") for i in (0, 1)],
        *[F.when(taken > 0, last[f"s{i}"]).otherwise(zero).alias(f"h{i}") for i in (0, 1)]), "plan")
    roots = plan.select(
        "conv_id", zero.alias("depth"), *[zero.alias(c) for c in ("f0", "f1", "p0", "p1", "t0", "t1", "bytes")],
        (F.col("no_tail") & (F.col("taken") == 0)).alias("ends"))
    heads = plan.select("conv_id", "no_tail", "taken", F.explode("head").alias("t")).select(
        "conv_id", F.col("t.at").alias("depth"), F.col("t.s0").alias("f0"), F.col("t.s1").alias("f1"), F.col("t.b0").alias("p0"),
        F.col("t.b1").alias("p1"), "t.t0", "t.t1", "t.bytes", (F.col("no_tail") & (F.col("t.at") == F.col("taken"))).alias("ends"))
    # A tail moves forward by as many turns as its head is shorter than what it replaces.
    back = [pack([pow(b, -k, p) for b, p in zip(bases, PRIMES)]) for k in range(MAX_SHARED + 1)]
    factor = [F.get(F.array(*[F.lit(pair[i]).cast("long") for pair in back]), F.col("shared") - F.col("taken")) for i in (0, 1)]
    tails = turns.join(plan.drop("head"), "conv_id").where("at > shared").select(
        "conv_id", (F.col("at") - F.col("shared") + F.col("taken")).alias("depth"),
        *[_compose(i, F.col(f"{c}{i}"), F.col(f"o{i}"), factor[i], F.col(f"h{i}")).alias(f"{name}{i}")
          for c, name in (("s", "f"), ("b", "p")) for i in (0, 1)],
        "t0", "t1", "bytes", (F.col("at") == F.col("size")).alias("ends"))
    return roots.unionByName(heads).unionByName(tails)


def _id_texts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Runs of ids of one node, joined by commas."""
    for frame in frames:
        key = frame[NODE].to_numpy()
        starts = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]).any(axis=1)])) if len(key) else []
        ids = frame["conv_id"].tolist()
        texts = [",".join(map(str, ids[a:b])) for a, b in zip(starts, [*starts[1:], len(ids)])]
        yield frame.iloc[starts].assign(ids=texts)


def _id_hashes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each node's ids, fed run by run."""
    node, digest = None, None
    for frame in frames:
        done = []
        for *key, ids in frame[[*NODE, "ids"]].itertuples(index=False):
            if key == node:
                digest.update(b"," + ids.encode())
                continue
            if node:
                done.append((*node, digest.hexdigest()))
            node, digest = key, hashlib.sha256(ids.encode())
        yield pd.DataFrame(done, columns=[*NODE, "ends_sha256"])
    if node:
        yield pd.DataFrame([(*node, digest.hexdigest())], columns=[*NODE, "ends_sha256"])


def ending_hashes(prefixes: DataFrame) -> DataFrame:
    """For each node where conversations end: SHA-256 of their ids, ascending and joined by commas.

    Ids are sorted and joined over the cluster; only the hash itself, which
    can't be split, reads a node's ids one after the other.
    """
    keys = [*NODE, "conv_id"]
    ends = prefixes.where("ends").select(*keys).repartitionByRange(*keys).sortWithinPartitions(*keys)
    runs = map_batches(ends, _id_texts, "depth long, f0 long, f1 long, conv_id long, ids string")
    return map_batches(runs.repartition(*NODE).sortWithinPartitions(*keys), _id_hashes,
                       "depth long, f0 long, f1 long, ends_sha256 string")


def subtree_totals(paths: DataFrame) -> DataFrame:
    """``leaves`` and ``saved`` of each path (conv_id, up) summed with those of all paths below it.

    In each step a path reaches twice as far up as in the one before.
    """
    paths = materialize(paths, "paths")
    while not (rising := paths.where("up is not null")).isEmpty():
        added = rising.groupBy(F.col("up").alias("conv_id")).agg(F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
        further = rising.select(F.col("conv_id").alias("up"), F.col("up").alias("beyond"))
        paths = materialize(paths.join(added, "conv_id", "left").join(further, "up", "left").select(
            "conv_id", F.col("beyond").alias("up"), (F.col("leaves") + F.coalesce("more_leaves", F.lit(0))).alias("leaves"),
            (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved")), "paths")
    return paths.drop("up")


def sums_before(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Adds ``before_<column>``: its sum over smaller depths of the same conv_id, in blocks of ``PATH_BLOCK`` depths."""
    rows = rows.withColumn("block", F.floor(F.col("depth") / PATH_BLOCK))
    within = Window.partitionBy("conv_id", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    across = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("conv_id", "block").agg(*[F.sum(c).alias(c) for c in columns])
    earlier = blocks.select("conv_id", "block", *[F.sum(c).over(across).alias(f"earlier_{c}") for c in columns]).where(
        F.col(f"earlier_{columns[0]}").isNotNull())
    zero = F.lit(0).cast("long")
    rows = rows.select("*", *[F.coalesce(F.sum(c).over(within), zero).alias(f"within_{c}") for c in columns])
    return rows.join(earlier, ["conv_id", "block"], "left").withColumns({
        f"before_{c}": F.col(f"within_{c}") + F.coalesce(f"earlier_{c}", zero) for c in columns})


def prefix_trie(conversations: DataFrame, base: Column | None = None, shared: Column | None = None) -> DataFrame:
    """All prefixes of the edited conversations, one row for each distinct one.

    ``conversations`` has one row for each turn (conv_id, turn, role, text).
    Conversation c is edited to the first ``shared`` turns of conversation
    ``base`` (fewer if it is shorter, none if it is absent) and its own turns
    after its first ``shared``; both are expressions over conv_id, ``shared`` is
    8 at most, and without them nothing is edited.

    Turns are ordered by turn, nulls first, those with equal numbers by a hash
    of role and text; a repeated row is a repeated turn. A null role or text is
    empty, and rows without a conv_id are left out. An empty table has no nodes.

    Columns: conv_id (the smallest that starts with the prefix), depth,
    parent_conv_id, n_convs, n_children, n_leaves and saved_tokens (both over the
    subtree; a node saves its last text's bytes for every conversation but one)
    and ends_sha256 (over the ids of the conversations that end there).
    """
    base = F.col("conv_id") if base is None else base
    shared = F.lit(0) if shared is None else shared
    for attempt in count():
        bases = multipliers(attempt)
        prefixes = materialize(edited_prefixes(fingerprinted_turns(conversations, bases), bases, base, shared), "prefixes")
        nodes = materialize(prefixes.groupBy(*NODE).agg(
            F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min("p0").alias("p0"), F.min("p1").alias("p1"),
            F.min("bytes").alias("bytes"), ((F.min("t0") == F.max("t0")) & (F.min("t1") == F.max("t1"))).alias("equal")), "nodes")
        if nodes.where("not equal").isEmpty():
            break
    nodes = nodes.withColumn("saved", (F.col("n_convs") - 1) * F.col("bytes"))
    # The smallest conversation of a node is also that of one of its children: such nodes form a path.
    paths = materialize(nodes.groupBy("conv_id").agg(
        F.min("depth").alias("top"), F.max("depth").alias("bottom"), F.sum("saved").alias("saved")), "owners")
    tops = nodes.join(paths.where("top > 0").select("conv_id", F.col("top").alias("depth")), ["conv_id", "depth"]).select(
        "conv_id", (F.col("depth") - 1).alias("depth"), F.col("p0").alias("f0"), F.col("p1").alias("f1"))
    links = materialize(tops.join(nodes.select(*NODE, F.col("conv_id").alias("up")), NODE).select("conv_id", "up", "depth"), "links")
    forks = links.groupBy(F.col("up").alias("conv_id"), F.col("depth").alias("bottom")).agg(F.lit(True).alias("forks"))
    paths = paths.join(links.select("conv_id", "up"), "conv_id", "left").join(forks, ["conv_id", "bottom"], "left").withColumn(
        "leaves", F.when(F.col("forks"), 0).otherwise(1).cast("long"))
    paths = materialize(paths, "leaves")
    totals = subtree_totals(paths.select("conv_id", "up", "leaves", "saved"))
    hung = links.join(totals, "conv_id").groupBy(F.col("up").alias("conv_id"), "depth").agg(
        F.count("*").alias("hung"), F.sum("leaves").alias("hung_leaves"), F.sum("saved").alias("hung_saved"))
    zero = F.lit(0).cast("long")
    steps = nodes.join(hung, ["conv_id", "depth"], "left").select(
        "conv_id", *NODE, "n_convs", F.coalesce("hung", zero).alias("hung"), F.coalesce("hung_leaves", zero).alias("leaves"),
        (F.col("saved") + F.coalesce("hung_saved", zero)).alias("saved"))
    whole = paths.select("conv_id", "top", "bottom", "up").join(
        totals.select("conv_id", F.col("leaves").alias("all_leaves"), F.col("saved").alias("all_saved")), "conv_id")
    rows = sums_before(steps, ["leaves", "saved"]).join(whole, "conv_id").join(ending_hashes(prefixes), NODE, "left")
    return rows.select(
        "conv_id", "depth", F.when(F.col("depth") > F.col("top"), F.col("conv_id")).otherwise(F.col("up")).alias("parent_conv_id"),
        "n_convs", (F.col("hung") + (F.col("depth") < F.col("bottom")).cast("long")).alias("n_children"),
        (F.col("all_leaves") - F.col("before_leaves")).alias("n_leaves"),
        (F.col("all_saved") - F.col("before_saved")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))


@query
def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prefix trie of conversations that each take up to eight opening turns from the first of their group of five."""
    conv = F.col("conv_id")
    return prefix_trie(spark.read.parquet(table_path(data_dir, "conversations")), base=conv - conv % 5,
                       shared=F.crc32(conv.cast("string").cast("binary")) % 9)
