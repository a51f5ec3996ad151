"""Hashes of a text's words and word sequences, computed for many texts at once.

A word is a run of anything but ASCII white space. Its 64-bit hash is a
polynomial over random values of its bytes, taken from running sums, so that
numpy never visits single words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

CHUNK_BYTES = 1 << 18  # its arrays of eight bytes each stay small in memory
IS_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
BYTE_VALUES = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256, dtype=np.uint64)
BASE = 0x9E3779B97F4A7C17  # odd, and three more than a multiple of four
INVERSE = pow(BASE, -1, 2**64)


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, for one chunk."""
    ones = np.ones(CHUNK_BYTES + 1, np.uint64)
    up, down = ones.copy(), ones.copy()
    up[1:], down[1:] = np.uint64(BASE), np.uint64(INVERSE)
    return np.cumprod(up), np.cumprod(down)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the words in at most ``CHUNK_BYTES`` bytes."""
    space = np.concatenate([[True], IS_SPACE[data], [True]])
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = _powers()
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[data] * up[:len(data)])])
    return starts, mix((sums[ends] - sums[starts]) * down[starts])


def word_hashes(texts: list[bytes]) -> Iterator[np.ndarray]:
    """The hashes of each text's words, in order."""
    at = 0
    while at < len(texts):
        size, end = 0, at
        while end < len(texts) and (end == at or size + len(texts[end]) + 1 <= CHUNK_BYTES):
            size += len(texts[end]) + 1
            end += 1
        if size <= CHUNK_BYTES:
            starts, hashes = _word_hashes(np.frombuffer(b"\n".join(texts[at:end]), np.uint8))
            bounds = np.cumsum([len(t) + 1 for t in texts[at:end]])
            yield from np.split(hashes, np.searchsorted(starts, bounds[:-1]))
        else:
            yield _long_text(texts[at])
        at = end


def _long_text(text: bytes) -> np.ndarray:
    """Chunks end at white space; a word longer than a chunk is hashed by its chunks' hashes."""
    data, parts, at = np.frombuffer(text, np.uint8), [], 0
    while at < len(data):
        chunk = data[at:at + CHUNK_BYTES]
        spaces = np.flatnonzero(IS_SPACE[chunk])
        if at + len(chunk) < len(data) and len(spaces):
            chunk = chunk[:spaces[-1] + 1]
        elif at + len(chunk) < len(data):
            run = [_word_hashes(chunk)[1]]
            at += len(chunk)
            while at < len(data) and not IS_SPACE[data[at]]:
                rest = data[at:at + CHUNK_BYTES]
                stop = np.flatnonzero(IS_SPACE[rest])
                rest = rest[:stop[0]] if len(stop) else rest
                run.append(_word_hashes(rest)[1])
                at += len(rest)
            parts.append(sequence_hashes(np.concatenate(run), len(run)))
            continue
        parts.append(_word_hashes(chunk)[1])
        at += len(chunk)
    return np.concatenate(parts) if parts else np.empty(0, np.uint64)


def sequence_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of every run of ``width`` consecutive words; none if there are fewer."""
    count = len(words) - width + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for i in range(width):
        total = total * np.uint64(BASE) + words[i:i + count]
    return mix(total)
