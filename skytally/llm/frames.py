"""Small helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.dataset
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.sources.tables import scratch_root


def settle(df: DataFrame) -> DataFrame:
    """Compute `df` once into the shared checkpoint folder, so that later steps survive lost executors."""
    scratch_root(df.sparkSession)
    return df.checkpoint(eager=True)


def read_batches(path: str, rows: int = 1024) -> Iterator[pa.RecordBatch]:
    """Rows of a Parquet table in a shared folder, read by a task a batch at a time."""
    store, folder = FileSystem.from_uri(path)
    yield from pyarrow.dataset.dataset(folder, filesystem=store, format="parquet").to_batches(batch_size=rows)


#: Bits of a sieve: 4 MB in all, whatever the number of ids.
SIEVE_BITS = 1 << 25


class Sieve:
    """A test that is true for every id in a table and for few others.

    It keeps rows that a join would drop out of the join's shuffle. Its size is fixed; with very
    many ids it lets more rows through, which the join then drops.
    """

    def __init__(self, ids: DataFrame, column: str):
        words = (
            ids.select(self.place(F.col(column)).alias("at"))
            .groupBy(F.expr("at div 64").alias("word"))
            .agg(F.expr("bit_or(shiftleft(1L, cast(at % 64 as int)))").alias("bits"))
            .toArrow()
        )
        self.held = np.zeros(SIEVE_BITS // 64, dtype=np.uint64)
        self.held[np.asarray(words["word"])] = np.asarray(words["bits"]).view(np.uint64)

    @staticmethod
    def place(key: Column) -> Column:
        """Bit of an id, never null."""
        return F.pmod(F.xxhash64(key), F.lit(SIEVE_BITS))

    def known(self, places: pa.Array) -> np.ndarray:
        """Whether the bits at these places are set, for use inside a task."""
        at = np.asarray(places)
        return (self.held[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1) == 1

    def admits(self, key: Column) -> Column:
        """The test as a column."""

        def known(at: pa.Array) -> pa.Array:
            return pa.array(self.known(at))

        return F.arrow_udf(known, "boolean")(self.place(key))
