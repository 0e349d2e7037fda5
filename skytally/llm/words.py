"""Token ids of whole texts, with the work per distinct word done once per Python worker."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

#: Words that a worker remembers before it starts afresh; bounds its memory, not the result.
MAX_WORDS = 350_000
#: Bytes of text handled at once.
SLICE_BYTES = 2 << 20


def text_slices(batch: pa.RecordBatch, column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that a slice holds at most about `most` bytes of text, or one row.

    After the last slice Arrow hands freed memory back, as workers live on between tasks.
    """
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), dtype=np.int64)
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // most)) + 1
    edges = [0, *cuts.tolist(), batch.num_rows]
    for start, end in zip(edges, edges[1:], strict=False):
        if end > start:
            yield batch.slice(start, end - start)
    pa.default_memory_pool().release_unused()


class WordIds:
    """Ids of words as little-endian unsigned 32-bit bytes, found by `encode` when first met."""

    def __init__(self, encode: Callable[[list[str]], list[bytes]], most: int = MAX_WORDS):
        self.encode, self.most, self.known = encode, most, {}

    def of(self, words: list[str]) -> list[bytes]:
        if len(self.known) > self.most:
            self.known.clear()
        if missing := [w for w in words if w not in self.known]:
            self.known.update(zip(missing, self.encode(missing), strict=True))
        return list(map(self.known.__getitem__, words))


#: Ids of distinct words: all of them one after another, and where those of each word start and how many there are.
Solved = tuple[np.ndarray, np.ndarray, np.ndarray]


def in_a_row(found: list[bytes]) -> Solved:
    """Ids given as bytes per word."""
    counts = np.fromiter(map(len, found), dtype=np.int64, count=len(found)) // 4
    return np.frombuffer(b"".join(found), dtype="<u4"), np.cumsum(counts) - counts, counts


def spread_ids(lists: pa.ListArray, solve: Callable[[pa.Array], Solved]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all lists of words one after another, and where each list's begin. Each distinct word is solved once."""
    coded = lists.flatten().dictionary_encode()
    codes = np.asarray(coded.indices, dtype=np.int64)
    flat, starts, counts = solve(coded.dictionary)
    n = counts[codes]
    ends = np.cumsum(n)
    ids = flat[np.repeat(starts[codes] - (ends - n), n) + np.arange(int(ends[-1]) if len(ends) else 0)]
    return ids, np.concatenate(([0], ends))[word_edges(lists)]


def joined_ids(lists: pa.ListArray, ids_of: Callable[[list[str]], list[bytes]]) -> list[np.ndarray]:
    """For each list of words, the ids of its words one after another."""
    ids, edges = spread_ids(lists, lambda words: in_a_row(ids_of(words.to_pylist())))
    return [ids[a:b] for a, b in zip(edges[:-1], edges[1:], strict=True)]


def word_edges(lists: pa.ListArray) -> np.ndarray:
    """Where each list starts in the flattened values, and where the last one ends."""
    return np.asarray(lists.offsets, dtype=np.int64) - lists.offsets[0].as_py()


def hash_strings(values: pa.Array) -> np.ndarray:
    """A stable 64-bit hash of each string."""
    return pd.util.hash_array(values.to_numpy(zero_copy_only=False).astype(object), categorize=False)


def mixed(left: np.ndarray, right: np.ndarray, seed: int) -> np.ndarray:
    """A stable 64-bit hash of ordered pairs of hashes."""
    with np.errstate(over="ignore"):
        x = left * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed)
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93) + right
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return x ^ (x >> np.uint64(32))


class HashedWords:
    """Hashes of the words of some texts, one after another, and of any run of them.

    Words are what lies between ASCII white space. `edges` tells where each text's words begin.
    The hash of a run depends on its words and their order alone: prefix sums of a polynomial
    give it for any two positions at once.
    """

    _powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    #: Odd bases of the polynomials; two hashes with different bases tell runs apart to 128 bits.
    BASES = (0x9DDFEA08EB382D69, 0xC2B2AE3D27D4EB4F)

    def __init__(self, texts: pa.Array):
        lists = pc.ascii_split_whitespace(texts)
        coded = lists.flatten().dictionary_encode()
        codes, words = np.asarray(coded.indices, dtype=np.int64), coded.dictionary
        filled = np.asarray(pc.binary_length(words), dtype=np.int64) > 0
        real = filled[codes] if len(codes) else np.zeros(0, dtype=bool)
        self.edges = np.concatenate(([0], np.cumsum(real)))[word_edges(lists)]
        self.hashes = hash_strings(words)[codes[real]] if len(codes) else np.zeros(0, np.uint64)
        self._sums = {}

    def _base(self, which: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        size = len(self.hashes) + 1
        powers = self._powers.get(which)
        if powers is None or len(powers[0]) < size:
            room = max(size, 1 << 19)
            base = self.BASES[which]
            rise, fall = np.full(room, base, np.uint64), np.full(room, pow(base, -1, 1 << 64), np.uint64)
            rise[0] = fall[0] = 1
            powers = self._powers[which] = np.cumprod(rise), np.cumprod(fall)
        if which not in self._sums:
            own = mixed(self.hashes, self.hashes, which + 1)
            self._sums[which] = np.concatenate((np.zeros(1, np.uint64), np.cumsum(own * powers[1][: size - 1])))
        return self._sums[which], *powers

    def runs(self, start: np.ndarray, end: np.ndarray, which: int = 0) -> np.ndarray:
        """Hash of the words from each start up to each end."""
        sums, rise, _ = self._base(which)
        return mixed((sums[end] - sums[start]) * rise[start], (end - start).astype(np.uint64), 50 + which)
