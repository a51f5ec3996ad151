"""Byte-level BPE encoding and decoding with a segment tree per piece.

The leaves of a piece's tree are its byte positions; a leaf holds the merge
rank of the token that starts there with its right neighbour. The root is thus
the leftmost pair of lowest rank. A merge changes three leaves (the merged
token, its left neighbour, the swallowed right one) and the paths above them.
Trees of equal size are kept in one array, so that numpy merges thousands of
pieces in step. Of long pieces only few fit beside each other, so they are merged
one by one without numpy, whose cost per call would outweigh the work.
"""

from __future__ import annotations

import base64
import os
from array import array
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyflow.llm.batches import blocks, map_batches
from studyflow.llm.units import UnitEncoder
from studyflow.session import query
from studyflow.sources.tables import table_path

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NO_PAIR = np.int64(2**62)
TREE_CELLS = 1 << 15  # leaves handled at once, few enough to stay in a core's cache
LONG_LEVELS = 11  # depth of the trees of long pieces: more than 1,024 bytes


class ByteBPE:
    """A vocabulary of byte strings by merge rank; the rank is the token's id."""

    def __init__(self, rank_file: bytes):
        entries = [line.split() for line in rank_file.splitlines() if line.strip()]
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        size = max(self.ranks.values()) + 1
        self.tokens = [b""] * size
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.byte_ids = np.array([self.ranks.get(bytes([b]), -1) for b in range(256)], np.int64)
        pairs = sorted(
            (self.ranks[token[:i]] << 32 | self.ranks[token[i:]], rank)
            for token, rank in self.ranks.items() for i in range(1, len(token))
            if token[:i] in self.ranks and token[i:] in self.ranks)
        self.pair_keys = np.array([key for key, _ in pairs] + [2**63 - 1], np.int64)
        self.pair_ranks = np.array([rank for _, rank in pairs] + [0], np.int64)
        self.split = regex.compile(SPLIT_PATTERN)
        self.lengths = np.array([len(t) for t in self.tokens], np.int64)
        self.starts = np.concatenate([[0], np.cumsum(self.lengths)[:-1]])
        self.flat = np.frombuffer(b"".join(self.tokens), np.uint8)
        self.units = UnitEncoder(self.encode_units)

    def encode(self, texts) -> list[np.ndarray]:
        return self.units.encode(texts)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of a sequence of token ids."""
        lengths = self.lengths[ids]
        total = int(lengths.sum())
        ends = np.cumsum(lengths)
        return self.flat[np.repeat(self.starts[ids] - ends + lengths, lengths) + np.arange(total)].tobytes()

    def encode_units(self, units: list[str]) -> list[bytes]:
        """Split each unit into pieces, merge each distinct piece once."""
        split = [[p.encode("utf-8", "surrogatepass") for p in self.split.findall(u)] for u in units]
        merged = self.merge(list(dict.fromkeys(p for pieces in split for p in pieces)))
        return [b"".join(map(merged.__getitem__, pieces)) for pieces in split]

    def merge(self, pieces: list[bytes]) -> dict[bytes, bytes]:
        """Token ids of each piece, as little-endian uint32."""
        out: dict[bytes, bytes] = {}
        by_size: dict[int, list[bytes]] = {}
        for piece in pieces:
            if (rank := self.ranks.get(piece)) is not None:  # merges always reach a whole-piece token
                out[piece] = rank.to_bytes(4, "little")
            else:
                by_size.setdefault(max(1, (len(piece) - 1).bit_length()), []).append(piece)
        for levels, group in by_size.items():
            if levels >= LONG_LEVELS:
                out.update((piece, self._merge_long(piece, levels)) for piece in group)
                continue
            step = max(1, TREE_CELLS >> levels)
            for at in range(0, len(group), step):
                block = group[at:at + step]
                out.update(zip(block, self._merge_block(block, levels)))
        return out

    def _pair_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = np.where((left < 0) | (right < 0), -1, left << 32 | right)
        at = np.searchsorted(self.pair_keys, key)
        return np.where(self.pair_keys[at] == key, self.pair_ranks[at], -1)

    @cached_property
    def _ranks_of_pairs(self) -> dict[int, int]:
        return dict(zip(self.pair_keys.tolist(), self.pair_ranks.tolist()))

    def _merge_long(self, piece: bytes, levels: int) -> bytes:
        size, none = 1 << levels, int(NO_PAIR)
        first = self.byte_ids[np.frombuffer(piece, np.uint8)]
        ranks = self._pair_rank(first[:-1], first[1:])
        nodes = np.full(2 * size, NO_PAIR)
        nodes[size:size + len(ranks)] = np.where(ranks < 0, NO_PAIR, ranks << levels | np.arange(len(ranks)))
        for level in range(levels - 1, -1, -1):
            low = 1 << level
            nodes[low:2 * low] = np.minimum(nodes[2 * low:4 * low:2], nodes[2 * low + 1:4 * low:2])
        tree, ids = array("q", nodes.tobytes()), array("q", first.tobytes())
        # One place more than there are bytes, which stands for "no neighbour".
        end = len(ids)
        ids.append(-1)
        after, before = array("q", [*range(1, end + 1), end]), array("q", [end, *range(end)])
        rank_of = self._ranks_of_pairs.get
        while (best := tree[1]) < none:
            at = best & (size - 1)
            swallowed = after[at]
            following = after[swallowed]
            ids[at], ids[swallowed] = best >> levels, -1
            after[at], before[following] = following, at
            for changed in (swallowed, at, before[at]):
                if changed == end:
                    continue
                rank = rank_of(ids[changed] << 32 | ids[after[changed]])
                node = changed + size
                tree[node] = none if rank is None else rank << levels | changed
                while node > 1:
                    lowest = min(tree[node], tree[node ^ 1])
                    node >>= 1
                    if tree[node] == lowest:
                        break
                    tree[node] = lowest
        merged = np.array(ids)
        return merged[merged >= 0].astype("<u4").tobytes()

    def _merge_block(self, pieces: list[bytes], levels: int) -> list[bytes]:
        n, size = len(pieces), 1 << levels
        place = np.arange(size)
        lengths = np.array([len(p) for p in pieces])[:, None]
        # Column ``size`` stands for "no neighbour".
        ids = np.full((n, size + 1), -1, np.int64)
        ids[:, :size][place < lengths] = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        after = np.full((n, size + 1), size)
        after[:, :size] = np.where(place + 1 < lengths, place + 1, size)
        before = np.full((n, size + 1), size)
        before[:, 1:size] = place[:-1]

        def leaf(row, at):
            rank = self._pair_rank(ids[row, at], ids[row, after[row, at]])
            return np.where(rank < 0, NO_PAIR, rank << levels | at)

        tree = np.full((n, 2 * size), NO_PAIR)
        tree[:, size:] = leaf(np.arange(n)[:, None], place[None, :])
        for level in range(levels - 1, -1, -1):
            low = 1 << level
            tree[:, low:2 * low] = np.minimum(tree[:, 2 * low:4 * low:2], tree[:, 2 * low + 1:4 * low:2])
        row = np.arange(n)
        while True:
            best = tree[row, 1]
            row, best = row[best < NO_PAIR], best[best < NO_PAIR]
            if not len(row):
                break
            at = best & (size - 1)
            swallowed = after[row, at]
            following = after[row, swallowed]
            ids[row, at] = best >> levels
            ids[row, swallowed] = -1
            after[row, at] = following
            before[row, following] = at
            left = before[row, at]
            changed = np.stack([swallowed, at, np.where(left == size, at, left)])
            node = changed + size
            tree[row, node] = leaf(row, changed)
            for _ in range(levels):
                node = node >> 1
                tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])
        kept = ids >= 0
        flat = ids[kept].astype("<u4").tobytes()
        ends = (4 * np.cumsum(kept.sum(axis=1))).tolist()
        return [flat[a:b] for a, b in zip([0, *ends], ends)]


@lru_cache(maxsize=2)
def vocabulary(rank_file: bytes) -> ByteBPE:
    """The vocabulary, built once in each Python process."""
    return ByteBPE(rank_file)


def read_ranks(ranks_path: str) -> bytes:
    with open(ranks_path, "rb") as file:
        return file.read()


def encode(docs: DataFrame, ranks_path: str, key: str = "doc_id", text: str = "text", decoded: bool = False) -> DataFrame:
    """Token ids of every whole text: ``key`` and ``ids`` array<int>, one row per input row.

    ``decoded`` adds the bytes that the ids decode to, in the same pass. A null
    or empty text has no ids. Repeated rows give repeated results and other
    columns are ignored. No special tokens are recognised or added.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def run(frames):
        bpe = vocabulary(ranks.value)
        for frame in blocks(frames):
            ids = bpe.encode(frame["text"])
            out = pd.DataFrame({"key": frame["key"].values, "ids": [i.astype("i4") for i in ids]})
            yield out.assign(decoded=[bpe.decode(i) for i in ids]) if decoded else out

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = f"key {rows.schema['key'].dataType.simpleString()}, ids array<int>" + ", decoded binary" * decoded
    return map_batches(rows, run, schema).withColumnRenamed("key", key)


def decode(encoded: DataFrame, ranks_path: str, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """The bytes of every sequence of ids: ``key``, ``ids`` and ``decoded`` binary (null ids: empty)."""
    ranks = encoded.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def run(frames):
        bpe = vocabulary(ranks.value)
        for frame in blocks(frames):
            yield frame.assign(decoded=[b"" if i is None else bpe.decode(np.asarray(i, np.int64)) for i in frame["ids"]])

    rows = encoded.select(F.col(key).alias("key"), F.col(ids).alias("ids"))
    kind = rows.schema["key"].dataType.simpleString()
    return (map_batches(rows, run, f"key {kind}, ids array<int>, decoded binary")
            .withColumnsRenamed({"key": key, "ids": ids}))


@query
def token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document; token counts and digests of the ids and of the decoded bytes."""
    ranks_path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return encode(docs, ranks_path, decoded=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
