"""Hard negatives for contrastive training, found by the threshold algorithm over sorted coordinate lists."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.llm.frames import read_batches, settle
from skytally.sources.tables import new_scratch_dir

#: Rows whose sorted lists one task holds.
BLOCK_ROWS = 20_000
#: Rows read from each list in the first step of a search; later steps read twice as many each.
FIRST_STEP = 32

#: A window of scores: a positive's score, and the least and largest percentage of it that a negative may reach.
Bounds = tuple[int, int, int]


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled with zeros."""
    sizes = np.diff(np.asarray(column.offsets))
    out = np.zeros((len(sizes), dimensions), dtype=np.int64)
    out[np.arange(dimensions) < sizes[:, None]] = np.asarray(column.flatten())
    return out


class SortedLists:
    """The rows of one block, listed by each coordinate in ascending order."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.lists = np.argsort(vectors.T, axis=1, kind="stable")

    def walk(self, anchor: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int | float]]:
        """Rows not met before with their scores, and the most that any row not met yet can score.

        A list is read from its largest value down where the anchor's coordinate is positive and from
        its smallest up where it is negative. Lists of coordinates that are zero say nothing.
        """
        total = len(self.ids)
        signed = [self.lists[d, ::-1] if anchor[d] > 0 else self.lists[d] for d in np.flatnonzero(anchor)]
        if not signed:
            yield np.arange(total), np.zeros(total, dtype=np.int64), -math.inf
            return
        used, seen = np.flatnonzero(anchor), np.zeros(total, dtype=bool)
        depth, step = 0, FIRST_STEP
        while depth < total:
            end = min(total, depth + step)
            met = np.zeros(total, dtype=bool)
            met[np.concatenate([rows[depth:end] for rows in signed])] = True
            fresh = np.flatnonzero(met & ~seen)
            seen |= met
            last = self.vectors[[rows[end - 1] for rows in signed], used]
            yield fresh, self.vectors[fresh] @ anchor, int(last @ anchor[used]) if end < total else -math.inf
            depth, step = end, 2 * step

    def best(self, anchor: np.ndarray, wanted: np.ndarray, windows: list[Bounds | None], k: int) -> list[list[tuple[int, int]]]:
        """For each window, the k wanted rows of highest score in it as (id, score), ties to the smaller id.

        A window is settled once no row still to come can reach its k-th score or its lower end.
        """
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in windows]
        still = set(range(len(windows)))
        for rows, scores, most in self.walk(anchor):
            ours = wanted[rows]
            ids, scores = self.ids[rows[ours]], scores[ours]
            for w in list(still):
                inside = slice(None)
                if windows[w]:
                    positive, low, high = windows[w]
                    inside = (low * positive <= 100 * scores) & (100 * scores <= high * positive)
                all_ids, all_scores = np.append(found[w][0], ids[inside]), np.append(found[w][1], scores[inside])
                first = np.lexsort((all_ids, -all_scores))[:k]
                found[w] = all_ids[first], all_scores[first]
                full = len(first) == k and most < found[w][1][-1]
                if full or (windows[w] and 100 * most < low * positive):
                    still.remove(w)
            if not still:
                break
        return [list(zip(i.tolist(), s.tolist(), strict=True)) for i, s in found]


def _search(batches: Iterator[pa.RecordBatch], anchors: str, dimensions: int, k: int, low: int, high: int) -> Iterator[pa.RecordBatch]:
    """Each anchor's best rows of this block: of its own label or, once it has positives, its negatives for each."""
    if not (held := [b for b in batches if b.num_rows]):
        return
    block = pa.Table.from_batches(held)
    ids, labels = (block.column(c).to_numpy() for c in ("id", "label"))
    lists = SortedLists(ids, labels, _matrix(block.column("v").combine_chunks(), dimensions))
    for asking in read_batches(anchors):
        out = []
        queries = _matrix(asking.column("v"), dimensions)
        for i, (anchor, own, label) in enumerate(zip(*(asking.column(c).to_pylist() for c in ("anchor", "id", "label")), strict=True)):
            if "positives" in asking.schema.names:
                positives = [(p["id"], p["score"]) for p in asking.column("positives")[i].as_py()]
                found = lists.best(queries[i], labels != label, [(score, low, high) for _, score in positives], k)
                for place, ((positive, score), negatives) in enumerate(zip(positives, found, strict=True)):
                    out += [(anchor, own, place, positive, score, *n) for n in negatives]
            else:
                (found,) = lists.best(queries[i], (labels == label) & (ids != own), [None], k)
                out += [(anchor, own, None, None, None, *p) for p in found]
        columns = zip(*out, strict=True) if out else [[]] * len(_FOUND)
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=_FOUND)


_FOUND = ["anchor", "anchor_id", "place", "positive_id", "positive_score", "id", "score"]


def mine(
    vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "vector", label_col: str = "label",
    *, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
) -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the hardest rows of other labels.

    Vectors hold whole numbers and scores are inner products, which must fit 64 bits. An anchor's
    positives are its first `positives` other rows of its label. For each, the first `negatives` rows
    of other labels count whose score is `low` to `high` percent of the positive's. Higher scores come
    first, ties go to the smaller id, and there are fewer rows where fewer qualify: a positive of
    negative score has none. Returns `anchor_id`, `positive_id`, `rank` (from 1), `negative_id`,
    `positive_score` and `negative_score`.

    Rows with a null id, label or vector, or a null component, take no part. Shorter vectors are
    filled with zeros. A repeated id counts once per row, but never as its own anchor's positive; exact
    repeats of an anchor are one. An empty table gives an empty result.

    The rows are dealt into blocks, whatever their label. A task lists its block by every coordinate and
    reads all anchors from the shared checkpoint folder, a batch at a time, so neither side is copied.
    """
    spark = vectors.sparkSession
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.xxhash64(label_col).alias("label"),
        F.col(vector_col).cast("array<long>").alias("v"), is_anchor.alias("asks"), F.col(label_col).isNotNull().alias("labelled"),
    ).filter("id is not null and labelled and v is not null and not exists(v, x -> x is null)").drop("labelled")
    size = rows.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("v")).alias("d")).first()
    blocks = settle(rows.repartition(max(1, math.ceil(size["n"] / BLOCK_ROWS))))
    schema = ", ".join(f"{c} long" for c in _FOUND)

    def best(anchors: DataFrame, k: int) -> DataFrame:
        path = new_scratch_dir(spark, "anchors")
        anchors.write.parquet(path)
        search = partial(_search, anchors=path, dimensions=size["d"] or 0, k=k, low=low, high=high)
        rank = F.row_number().over(Window.partitionBy("anchor", "place").orderBy(F.desc("score"), "id"))
        return blocks.select("id", "label", "v").mapInArrow(search, schema).withColumn("rank", rank).filter(F.col("rank") <= k)

    anchors = settle(blocks.filter("asks").select("id", "label", "v").distinct().withColumn("anchor", F.monotonically_increasing_id()))
    near = best(anchors, positives).groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("rank", "id", "score"))).alias("positives"))
    found = best(anchors.join(near, "anchor"), negatives)
    return found.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
