"""Exact top-k search by a Voronoi join: only data that a query's bound admits is compared with it."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.llm.frames import settle

#: Pivots at most; their vectors and the summaries of their cells go to every task.
MAX_PIVOTS = 512
#: Data rows and queries that meet in one task, about.
BLOCK_ROWS, BLOCK_QUERIES = 20_000, 20_000


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled with zeros."""
    sizes = np.diff(np.asarray(column.offsets))
    values = np.asarray(column.flatten(), dtype=np.float64)
    if (sizes == dimensions).all():
        return values.reshape(len(sizes), dimensions)
    out = np.zeros((len(sizes), dimensions))
    out[np.arange(dimensions) < sizes[:, None]] = values
    return out


def best(queries: np.ndarray, query_ids: np.ndarray, data: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[int, int, float]]:
    """Per query, its k data rows of highest inner product, ties to the smaller id, never its own id."""
    for start in range(0, len(queries), 128):
        scores = queries[start : start + 128] @ data.T
        for query, row in zip(query_ids[start : start + 128], scores, strict=True):
            row[ids == query] = -np.inf
            least = np.partition(row, len(row) - k)[len(row) - k] if len(row) > k else -np.inf
            near = np.flatnonzero((row >= least) & (row > -np.inf))
            for i in near[np.lexsort((ids[near], -row[near]))][:k]:
                yield int(query), int(ids[i]), float(row[i])


def top_k(vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "vector", *, k: int = 5) -> DataFrame:
    """For each row that `is_query` marks, the k other rows of highest inner product.

    Returns `query_id`, `rank` (from 1), `<id_col>` and `score`; ties go to the smaller id, and a
    query has fewer rows if there are fewer others. Rows with a null id or vector take no part.
    Scores are exact while products of whole-number components stay below 2**53.

    All rows are grouped by their nearest pivot. A cell's summary holds its radius, its size and
    the k + 1 members nearest to the pivot. As q.x lies within |q| * |x - p| of q.p, the summaries
    give each query a score that k others reach, and for each cell the most it can offer. A query
    is sent only to cells that can offer enough, and each is solved there in blocks. A cell's data is
    copied once for every `BLOCK_QUERIES` queries sent to it, and not at all if there are none.
    """
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"), is_query.alias("asks")
    ).filter("id is not null and v is not null")
    size = rows.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("v")).alias("d")).first()
    dimensions = size["d"] or 0
    schema = f"query_id long, {id_col} long, score double"
    pivots = max(1, min(MAX_PIVOTS, round(math.sqrt(size["n"]) / 2)))
    drawn = rows.orderBy(F.xxhash64("id"), "id").limit(pivots).select("v").toArrow().column("v").combine_chunks()
    centres = np.unique(_matrix(drawn, dimensions), axis=0) if len(drawn) else np.zeros((1, dimensions))

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        norms = (centres**2).sum(axis=1)
        for batch in batches:
            x = _matrix(batch.column("v"), dimensions)
            cell = np.argmin(norms - 2 * (x @ centres.T), axis=1)
            away = np.sqrt(((x - centres[cell]) ** 2).sum(axis=1))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell), pa.array(away)], names=["id", "v", "asks", "cell", "away"])

    placed = settle(rows.mapInArrow(nearest, "id long, v array<double>, asks boolean, cell long, away double"))
    order = F.row_number().over(Window.partitionBy("cell").orderBy("away", "id"))
    close = placed.select("cell", "away", "id").withColumn("place", order).filter(F.col("place") <= k + 1)
    cells = placed.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), F.max("away").alias("radius")).toPandas()
    close = close.select("cell", "away").toPandas()
    of, counts, radius = (cells[c].to_numpy() for c in ("cell", "n", "radius"))
    close_cell, close_away = close["cell"].to_numpy(), close["away"].to_numpy()
    blocks = np.maximum(1, -(-counts // BLOCK_ROWS)).astype(np.int64)

    def admitted(batch: pa.RecordBatch) -> np.ndarray:
        """Which cells can offer enough, by query."""
        x = _matrix(batch.column("v"), dimensions)
        norm = np.sqrt((x**2).sum(axis=1))[:, None] * (1 + 1e-9)
        centre = x @ centres.T
        sure = np.sort(centre[:, close_cell] - norm * close_away, axis=1)
        enough = sure[:, -(k + 1)] if sure.shape[1] > k else np.full(len(x), -np.inf)  # one of them may be the query
        return centre[:, of] + norm * radius >= enough[:, None] - 1e-6 * (1 + np.abs(enough[:, None]))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([of, admitted(batch).sum(axis=0)], ["cell", "n"])

    asking = placed.filter("asks").select("id", "v")
    asked = dict(asking.mapInArrow(counted, "cell long, n long").groupBy("cell").agg(F.sum("n")).collect())
    parts = np.array([math.ceil(asked.get(cell, 0) / BLOCK_QUERIES) for cell in of.tolist()], dtype=np.int64)

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            query, cell = np.nonzero(admitted(batch))
            again = blocks[cell]
            query, cell = np.repeat(query, again), np.repeat(cell, again)
            block = np.arange(len(query)) - np.repeat(np.cumsum(again) - again, again)
            taken = pa.array(query)
            places = [pa.array(c) for c in (of[cell], block, parts[cell])]
            yield pa.RecordBatch.from_arrays([batch.column("id").take(taken), batch.column("v").take(taken), *places], names=["id", "v", "cell", "block", "parts"])

    def by_cell(values: np.ndarray) -> Column:
        pairs = [F.lit(x) for pair in zip(of.tolist(), values.tolist(), strict=True) for x in pair]
        return F.element_at(F.create_map(*pairs), F.col("cell")) if pairs else F.lit(1)

    queries = asking.mapInArrow(sent, "id long, v array<double>, cell long, block long, parts long")
    queries = queries.withColumn("part", F.pmod(F.xxhash64("id", F.lit(3)), F.col("parts"))).drop("parts")
    block = F.pmod(F.xxhash64("id", F.lit(5)), by_cell(blocks)).alias("block")
    copies = F.sequence(F.lit(0).cast("long"), by_cell(parts) - 1)
    data = placed.filter(by_cell(parts) > 0).select("id", "v", "cell", block, F.explode(copies).alias("part"))

    def solved(asking: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if not len(asking) or not len(held):
            return pd.DataFrame({"query_id": [], id_col: [], "score": []})
        pad = lambda v: np.stack([np.pad(x, (0, dimensions - len(x))) for x in v])
        found = best(pad(asking["v"]), asking["id"].to_numpy(), pad(held["v"]), held["id"].to_numpy(), k)
        return pd.DataFrame(found, columns=["query_id", id_col, "score"])

    by = ["cell", "block", "part"]
    found = queries.groupBy(*by).cogroup(data.groupBy(*by)).applyInPandas(solved, schema)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), id_col))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", id_col, "score")
