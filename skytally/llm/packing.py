"""Token sequences of fixed capacity, packed best-fit in a tree of residual rounds."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skytally.llm.frames import settle
from skytally.llm.words import MAX_WORDS, Solved, WordIds, in_a_row, spread_ids, text_slices

CAPACITY = 2048
#: Free tokens at which a sequence counts as nearly full and is emitted before the last round.
SLACK = 4
#: Nodes whose residue meets in one node of the next round.
FAN_IN = 16

#: Words of these characters are lower-cased and split into pieces as the tokenizer itself does.
_PLAIN = r"^[!-~À-ÖØ-öø-ÿ]*$"
_PIECE = r"('s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^\sa-z0-9ß-öø-ÿ]+)"
_MARK = "\x01"


@lru_cache(maxsize=2)
def _tokenizer(tokenizer_json: str) -> Tokenizer:
    """The tokenizer, read once in a worker's life."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    return tokenizer


def word_ids(tokenizer_json: str) -> Callable[[pa.Array], Solved]:
    """Solves words for a tokenizer that drops white space and lower-cases, and remembers them as long as it lives.

    A task makes its own, so that workers, which live on between tasks, do not hold what the last one learned.

    Arrow splits plain words into their pieces, so that only distinct pieces, far fewer than words, are
    looked up one by one. Pieces are told apart by a mark after each, a piece of its own, so that many
    are encoded in one call.
    """
    tokenizer = _tokenizer(tokenizer_json)
    (mark,) = tokenizer.encode(_MARK, add_special_tokens=False).ids

    def encode(words: list[str]) -> list[bytes]:
        groups = [" ".join(f"{w} {_MARK}" for w in words[i : i + 50]) for i in range(0, len(words), 50)]
        ids = np.array([i for x in tokenizer.encode_batch_fast(groups, add_special_tokens=False) for i in x.ids], dtype="<u4")
        ends = np.flatnonzero(ids == mark)
        if len(ends) > len(words):  # some words hold the mark themselves
            return [np.array(tokenizer.encode(w, add_special_tokens=False).ids, dtype="<u4").tobytes() for w in words]
        raw = ids.tobytes()
        return [raw[4 * a : 4 * b] for a, b in zip([0, *(ends[:-1] + 1).tolist()], ends.tolist(), strict=True)]

    pieces = WordIds(encode, 2 * MAX_WORDS)

    def looked_up(words: pa.Array) -> Solved:
        return in_a_row(pieces.of(words.to_pylist()))

    def solve(words: pa.Array) -> Solved:
        is_plain = pc.match_substring_regex(words, _PLAIN)
        apart = pc.replace_substring_regex(pc.utf8_lower(words.filter(is_plain)), _PIECE, r"\1 ")
        plain_ids, edges = spread_ids(pc.ascii_split_whitespace(pc.ascii_rtrim_whitespace(apart)), looked_up)
        odd_ids, odd_starts, odd_counts = looked_up(words.filter(pc.invert(is_plain)))
        plain = np.asarray(is_plain)
        starts, counts = np.empty((2, len(words)), dtype=np.int64)
        starts[plain], counts[plain] = edges[:-1], np.diff(edges)
        starts[~plain], counts[~plain] = len(plain_ids) + odd_starts, odd_counts
        return np.concatenate((plain_ids, odd_ids)), starts, counts

    return solve


def token_pieces(
    docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text", *, capacity: int = CAPACITY, end_id: int = 0
) -> DataFrame:
    """Tokenize whole texts, end each with `end_id`, and cut only those longer than `capacity`.

    Returns per piece: `<id_col>`, `piece` (from 0), `start` (ids of its document before it),
    `length` and `ids`: its token ids as little-endian unsigned 32-bit numbers, which
    `numpy.frombuffer(ids, "<u4")` reads. A null or empty text is one piece holding `end_id`. The
    tokenizer must treat white space as a separator only.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = word_ids(tokenizer_json)
        for batch in (part for whole in batches for part in text_slices(whole)):
            out = []
            all_ids, edges = spread_ids(pc.ascii_split_whitespace(batch.column("text")), known)
            for doc_id, first, last in zip(batch.column("id").to_pylist(), edges[:-1], edges[1:], strict=True):
                ids = np.append(all_ids[first:last], np.uint32(end_id)).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start : start + capacity]
                    out.append((doc_id, piece, start, len(part), part.tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), _PIECE_TYPES, strict=True)], names=_PIECE_COLUMNS)

    return rows.mapInArrow(cut, "id long, piece int, start long, length long, ids binary").withColumnRenamed("id", id_col)


_PIECE_COLUMNS = ["id", "piece", "start", "length", "ids"]
_PIECE_TYPES = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]


class Run(NamedTuple):
    """Items of one length in neighbouring bins: `per` in each of `bins` bins from `first` on, at `offset`."""

    length: int
    per: int
    first: int
    bins: int
    offset: int


def best_fit(counts: dict[int, int], capacity: int) -> tuple[list[Run], list[tuple[int, int, int]]]:
    """Put items, given as counts per length, longest first, each into the fullest bin that still holds it.

    Bins filled alike are handled as one, so the work depends on the number of lengths, not of items.
    Returns the runs, longest items first, and the bins with free room as (first bin, bins, room).
    """
    runs: list[Run] = []
    free: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
    some = 0  # bit r is set while a bin has r tokens free
    count = 0
    for size in sorted(counts, reverse=True):
        left = counts[size]
        while left:
            fits = some >> size
            if fits:
                room = size + (fits & -fits).bit_length() - 1
                first, bins = free[room].pop()
                if not free[room]:
                    some ^= 1 << room
            else:
                room, first, bins = capacity, count, -(-left // (capacity // size))
                count += bins
            most = room // size
            full = min(bins, left // most)
            rest = left - full * most if full < bins else 0
            for per, n in ((most, full), (rest, 1)):
                if per and n:
                    runs.append(Run(size, per, first, n, capacity - room))
                    if still := room - per * size:
                        free[still].append((first, n))
                        some |= 1 << still
                    first, bins, left = first + n, bins - n, left - per * n
            if bins:
                free[room].append((first, bins))
                some |= 1 << room
    return runs, [(first, bins, room) for room, group in enumerate(free) for first, bins in group]


def _node(capacity: int, slack: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Where the items of a node's children go, as ranges of their numbers within child and length.

    The node gets `_node` (the child), `_length` and `_count`. Items `_from` up to `_upto` go `_per` to a
    bin from `_bin` on, at `_at`; with `_next` of 0 or more they stay open and are numbered from there.
    """

    def places(counts: pd.DataFrame) -> pd.DataFrame:
        counts = counts.sort_values(["_length", "_node"], ignore_index=True)
        counts["_start"] = counts.groupby("_length")["_count"].cumsum() - counts["_count"]
        runs, free = best_fit(counts.groupby("_length")["_count"].sum().to_dict(), capacity)
        still = sorted((first, first + bins) for first, bins, room in free if room > slack)
        edges = sorted({edge for pair in still for edge in pair})
        starts = {first for first, _ in still}
        rows, seen, later = [], defaultdict(int), defaultdict(int)
        for size, per, first, bins, at in runs:
            cuts = [first, *edges[bisect_right(edges, first) : bisect_left(edges, first + bins)], first + bins]
            for a, b in pairwise(cuts):
                k = bisect_right(edges, a) - 1
                is_open = k >= 0 and edges[k] in starts
                n = per * (b - a)
                rows.append((size, seen[size], seen[size] + n, per, a, at, later[size] if is_open else -1))
                seen[size] += n
                later[size] += n * is_open
        found = counts.merge(pd.DataFrame(rows, columns=["_length", "_from", "_upto", "_per", "_bin", "_at", "_next"]), on="_length")
        found = found[(found["_from"] < found["_start"] + found["_count"]) & (found["_upto"] > found["_start"])]
        return found.assign(_from=found["_from"] - found["_start"], _upto=found["_upto"] - found["_start"])

    return places


def pack(items: DataFrame, length: str = "length", *, capacity: int = CAPACITY, slack: int = SLACK, fan_in: int = FAN_IN) -> DataFrame:
    """Add `sequence_id` and `offset`: items of 1 to `capacity` tokens packed into few sequences.

    Every partition packs its items best-fit and emits the sequences with at most `slack` tokens
    free. The items of its other sequences go up a tree: in each round the residue of `fan_in`
    nodes is packed anew, until one node emits all that is left. A node sees only how many items of
    each length there are, at most `capacity` numbers per child, and the items take their places by
    their number within node and length. Items share a sequence only whole, offsets leave no gap,
    and an empty table gives an empty result. Columns already named `sequence_id` or `offset` are replaced.
    """
    items = items.drop("sequence_id", "offset")
    names = items.columns
    nodes = max(1, items.rdd.getNumPartitions())
    alone = nodes == 1

    def local(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if not (held := [p for p in parts if len(p)]):
            return
        rows = pd.concat(held, ignore_index=True)
        rows = rows.sort_values([length, *(c for c in names if c != length)], ascending=False, kind="stable", ignore_index=True)
        runs, _ = best_fit(rows[length].value_counts().to_dict(), capacity)
        rows["_bin"] = np.concatenate([r.first + np.arange(r.per * r.bins) // r.per for r in runs])
        rows["offset"] = np.concatenate([r.offset + np.arange(r.per * r.bins) % r.per * r.length for r in runs])
        done = alone | (rows.groupby("_bin")[length].transform("sum") >= capacity - slack)
        rows["sequence_id"] = (rows["_node"] * (1 << 30) + rows["_bin"]).where(done, -1)
        rows["_number"] = rows.groupby([length, done]).cumcount()
        yield rows.drop(columns="_bin")

    numbers = {c: F.lit(0).cast("long") for c in ("_node", "offset", "sequence_id", "_number")}
    done = settle(items.withColumn("_node", F.spark_partition_id().cast("long")).mapInPandas(local, items.withColumns(numbers).schema))
    result, level = done.filter("sequence_id >= 0").select(*names, "sequence_id", "offset"), 0
    while nodes > 1:
        nodes, level = math.ceil(nodes / fan_in), level + 1
        rest = done.filter("sequence_id < 0").select(*names, "_node", "_number")
        counts = rest.groupBy("_node", F.col(length).cast("long").alias("_length")).agg(F.count(F.lit(1)).alias("_count"))
        node = _node(capacity, slack if nodes > 1 else capacity)
        fields = ["_node", "_length", "_count", "_start", "_from", "_upto", "_per", "_bin", "_at", "_next"]
        places = counts.groupBy(F.expr(f"_node div {fan_in}")).applyInPandas(node, ", ".join(f"{c} long" for c in fields))
        places = places.select(F.col("_node").alias("_child"), *fields[1:2], *fields[4:])
        own = (F.col("_node") == F.col("_child")) & (F.col(length) == F.col("_length"))
        placed = rest.join(places, own & (F.col("_number") >= F.col("_from")) & (F.col("_number") < F.col("_upto")))
        nth, parent = F.col("_number") - F.col("_from"), F.expr(f"_node div {fan_in}")
        sequence = F.lit(level << 58) + parent * (1 << 30) + F.col("_bin") + F.expr("(_number - _from) div _per")
        done = settle(
            placed.select(
                *names,
                parent.alias("_node"),
                (F.col("_at") + nth % F.col("_per") * F.col(length)).alias("offset"),
                F.when(F.col("_next") < 0, sequence).otherwise(F.lit(-1)).alias("sequence_id"),
                (F.col("_next") + nth).alias("_number"),
            )
        )
        result = result.unionByName(done.filter("sequence_id >= 0").select(*names, "sequence_id", "offset"))
    return result
