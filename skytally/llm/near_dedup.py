"""Near-duplicate texts: MinHash bands, sequential Bayesian pruning, and exact verification."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally.llm.components import components
from skytally.llm.frames import Sieve, settle
from skytally.llm.words import HashedWords, text_slices

#: Two sets of this similarity miss every band with a probability of (1 - 0.8**4)**24, about 3 in a million.
BANDS, ROWS = 24, 4
#: Signature rows compared before a pair is judged again.
BATCH = 16
#: Posterior probability of a link below which a pair is dropped without exact verification.
MISS = 1e-6
#: Buckets of at most so many sets compare all of them; larger ones go by leaders and rare shingles.
SMALL = 24
#: Bands in which large buckets compare their sets with a leader.
LEADER_BANDS = 3
#: Sets of a crowd whose common shingles make its centre; the centre decides speed, not results.
CENTRE_SETS = 60

#: Sets compared with their centre at once.
SLICE_SETS = 256

_draw = np.random.default_rng(20240229)
_A = _draw.integers(0, 2**31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_B = _draw.integers(0, 2**32, BANDS * ROWS, dtype=np.uint32)


def _distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values; for 64-bit hashes a plain sort is faster than `np.unique`."""
    found = np.sort(values)
    return found[np.concatenate(([True], found[1:] != found[:-1]))]


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's runs of `words` words, A-Z lower-cased; of a shorter text, its whole."""
    hashed = HashedWords(pc.ascii_lower(texts))
    starts = np.arange(max(0, len(hashed.hashes) - words + 1))
    runs = hashed.runs(starts, starts + words)
    for a, b in zip(hashed.edges[:-1], hashed.edges[1:], strict=True):
        if b - a >= words:
            yield _distinct(runs[a : b - words + 1])
        else:
            yield hashed.runs(np.array([a]), np.array([b])) if b > a else runs[:0]


def signature(shingles: np.ndarray) -> np.ndarray:
    """Least value of the set under each of the hash functions."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_A), np.uint32(0xFFFFFFFF))
    for i in range(0, len(short), 1024):  # small enough for a processor's cache
        values = np.multiply.outer(_A, short[i : i + 1024])
        values += _B[:, None]
        np.minimum(least, values.min(axis=1), out=least)
    return least


def least_matches(similarity: float, miss: float = MISS) -> np.ndarray:
    """Matching rows that a pair needs after each batch to stay.

    With every similarity equally likely beforehand, m matches in n rows leave a Beta(m+1, n-m+1)
    posterior; a pair goes once the part of it at `similarity` or above is less than `miss`.
    """
    grid = (np.arange(20_000) + 0.5) / 20_000
    above = grid >= similarity
    out = []
    for n in range(BATCH, BANDS * ROWS + 1, BATCH):
        for m in range(n + 1):
            log = m * np.log(grid) + (n - m) * np.log1p(-grid)
            density = np.exp(log - log.max())
            if density[above].sum() >= miss * density.sum():
                out.append(m)
                break
    return np.array(out)


def row_slices(batch: pa.RecordBatch, rows: int = SLICE_SETS) -> Iterator[pa.RecordBatch]:
    """Cut a batch into ones of few rows."""
    return (batch.slice(start, rows) for start in range(0, batch.num_rows, rows))


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))


def _linked(pairs: DataFrame, signatures: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) whose full sets are similar enough; most others go by their signatures first."""
    needed = least_matches(percent / 100)

    def pruned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            one, two = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint32).reshape(batch.num_rows, -1) for c in ("sa", "sb"))
            left, matches = np.arange(batch.num_rows), np.zeros(batch.num_rows, np.int64)
            for k, least in enumerate(needed):
                part = slice(k * BATCH, (k + 1) * BATCH)
                matches[left] += (one[left, part] == two[left, part]).sum(axis=1)
                left = left[matches[left] >= least]
            yield batch.select(["a", "b"]).take(pa.array(left))

    def side(df: DataFrame, value: str, name: str) -> DataFrame:
        return df.select(F.col("id").alias(name), F.col(value).alias("s" + name))

    survivors = (
        pairs.join(side(signatures, "signature", "a"), "a").join(side(signatures, "signature", "b"), "b").mapInArrow(pruned, "a long, b long")
    )
    common = F.size(F.array_intersect("sa", "sb"))
    return (
        survivors.join(side(sets, "shingles", "a"), "a")
        .join(side(sets, "shingles", "b"), "b")
        .filter(100 * common >= percent * (F.size("sa") + F.size("sb") - common))
        .select("a", "b")
    )


def near_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents connected by links between near-equal texts.

    Two documents are linked if their sets of distinct `words`-word shingles, A-Z lower-cased, have
    100 * common >= `percent` * all. Returns per row of `docs`: `<id_col>`, `n_shingles`,
    `component_id` (least id reachable over links) and `kept` (whether that is the row's own id).
    Null and empty texts have no shingles and are linked with nothing. Rows with one id share a group.

    Equal sets are merged first, so exact copies cost one comparison in all. MinHash bands put
    similar sets in one bucket. Small buckets compare their sets with each other. A large one, where
    that would be quadratic, compares them with a few leaders; what these leave apart is compared
    only where two sets differ from the centre of their crowd in the same shingles.
    """
    texts = _texts(docs, id_col, text_col)

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole)):
            sizes, ones, twos, signs = [], [], [], []
            for s in shingle_sets(batch.column("text"), words):
                sizes.append(len(s))
                with np.errstate(over="ignore"):
                    ones.append(int(s.sum(dtype=np.uint64).view(np.int64)) if len(s) else 0)
                    twos.append(int(((s ^ (s >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)).sum(dtype=np.uint64).view(np.int64)) if len(s) else 0)
                signs.append(signature(s).tobytes() if len(s) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(ones, pa.int64()), pa.array(twos, pa.int64()), pa.array(signs, pa.binary())],
                names=["id", "n", "one", "two", "signature"],
            )

    rows = settle(texts.mapInArrow(described, "id long, n long, one long, two long, signature binary"))
    key = ["n", "one", "two"]
    firsts = rows.filter("n > 0 and id is not null").groupBy(*key).agg(F.min("id").alias("first"))
    members = rows.select("id", *key).join(firsts, key, "left")
    signatures = settle(
        rows.join(firsts.select(*key, F.col("first").alias("id")), [*key, "id"], "left_semi").select("id", "n", "signature").dropDuplicates(["id"])
    )

    def banded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            signs = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint32).reshape(-1, BANDS, ROWS).astype(np.uint64)
            with np.errstate(over="ignore"):
                keys = np.full(signs.shape[:2], 0, np.uint64) + np.arange(BANDS, dtype=np.uint64)
                for r in range(ROWS):
                    keys = (keys ^ signs[:, :, r]) * np.uint64(0x9E3779B97F4A7C15)
                    keys ^= keys >> np.uint64(31)
            bands = np.tile(np.arange(BANDS, dtype=np.int32), batch.num_rows)
            of = [np.repeat(np.asarray(batch.column(c)), BANDS) for c in ("id", "n")]
            yield pa.record_batch([keys.view(np.int64).ravel(), bands, *of], ["bucket", "band", "id", "n"])

    buckets = signatures.mapInArrow(banded, "bucket long, band int, id long, n long")
    shared = (
        buckets.groupBy("bucket", "band")
        .agg(F.count(F.lit(1)).alias("size"), F.min_by("id", F.xxhash64("id", "band")).alias("leader"))
        .filter("size > 1")
    )
    held = settle(buckets.join(shared, ["bucket", "band"]))
    small = held.filter(F.col("size") <= SMALL).select("bucket", "band", "id", "n")
    fits = (F.least("x.n", "y.n") * 100 >= F.greatest("x.n", "y.n") * percent) & (F.col("x.id") < F.col("y.id"))
    within = small.alias("x").join(small.alias("y"), ["bucket", "band"]).filter(fits).select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))
    large = held.filter(F.col("size") > SMALL)
    to_leader = large.filter((F.col("band") < LEADER_BANDS) & (F.col("id") != F.col("leader"))).select(
        F.least("id", "leader").alias("a"), F.greatest("id", "leader").alias("b")
    )

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole)):
            sets = [s.view(np.int64) for s in shingle_sets(batch.column("text"), words)]
            yield pa.record_batch([batch.column("id"), pa.array(sets, pa.list_(pa.int64()))], ["id", "shingles"])

    wanted = settle(held.select("id").distinct())
    sets = settle(
        texts.filter(Sieve(wanted, "id").admits(F.col("id"))).join(wanted, "id", "left_semi").mapInArrow(listed, "id long, shingles array<long>").dropDuplicates(["id"])
    )
    links = settle(_linked(within.unionByName(to_leader).distinct(), signatures, sets, percent))
    if not large.isEmpty():
        sure, apart = _crowd_links(sets, large, links, percent)
        links = links.unionByName(sure).unionByName(settle(_linked(apart, signatures, sets, percent)))
    found = components(links, "a", "b").select(F.col("node").alias("first"), "component")
    return (
        members.join(found, "first", "left")
        .withColumn("component_id", F.coalesce("component", "first", "id"))
        .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
    )


def _crowd_links(sets: DataFrame, large: DataFrame, links: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Sure links, and pairs still to be verified, among the sets of large buckets.

    Sets that meet in large buckets form a crowd, and shingles that most of them hold its centre.
    Let D(x) be the shingles in which x and the centre differ. Two sets differ in at most
    |D(x)| + |D(y)| shingles, and in twice as many fewer as D(x) and D(y) share. With
    excess(x) = (100 + percent) * |D(x)| - (100 - percent) * |x|, they are linked if and only if
    2 * (100 + percent) * shared >= excess(x) + excess(y).

    So where the sum is not above zero, the link is sure, and linking each set with the one of least
    excess connects all of these. All other links need shared differences, at least one among the
    first few when both lists are in one order. This finds them without comparing the crowd's pairs.
    """
    crowds = components(large.select("id", "leader").distinct(), "id", "leader").select(F.col("node").alias("id"), F.col("component").alias("crowd"))
    crowded = settle(sets.join(crowds, "id"))
    some = crowded.withColumn("place", F.row_number().over(Window.partitionBy("crowd").orderBy(F.xxhash64("id")))).filter(F.col("place") <= CENTRE_SETS)
    sizes = some.groupBy("crowd").agg(F.count(F.lit(1)).alias("sets"))
    centres = (
        some.select("crowd", F.explode("shingles").alias("s")).groupBy("crowd", "s").count().join(sizes, "crowd")
        .filter(2 * F.col("count") > F.col("sets")).groupBy("crowd").agg(F.collect_list("s").alias("centre"))
    )

    def differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in row_slices(whole)):
            parts = []
            for row in zip(*(batch.column(c) for c in ("id", "crowd", "shingles", "centre")), strict=True):
                own, crowd = row[0].as_py(), row[1].as_py()
                held = np.asarray(row[2].values)
                centre = np.asarray(row[3].values) if row[3].is_valid else held[:0]
                more, less = np.setdiff1d(held, centre, True), np.setdiff1d(centre, held, True)
                n = len(more) + len(less)
                excess = (100 + percent) * n - (100 - percent) * len(held)
                # A partner differs in at least what it shares, and is larger by 100 / percent at most.
                shared = max(1, -(-(excess - (100 - percent) * len(held) * 100 // percent) // (100 + percent)))
                first = np.concatenate((more, less))[: max(0, n - shared + 1)]
                k = len(first) + 1
                rest = np.concatenate(([-1], n - np.arange(len(first))))
                parts.append((np.full(k, own), np.full(k, crowd), np.concatenate(([0], first)), np.full(k, excess), rest))
            if parts:
                yield pa.record_batch([np.concatenate(c) for c in zip(*parts, strict=True)], ["id", "crowd", "s", "excess", "rest"])

    found = settle(crowded.join(centres, "crowd", "left").mapInArrow(differences, "id long, crowd long, s long, excess long, rest long"))
    whole = found.filter("rest < 0")
    cores = whole.groupBy("crowd").agg(F.min_by("id", F.struct("excess", "id")).alias("core"), F.min("excess").alias("least"))
    sure = settle(
        whole.join(cores, "crowd").filter("excess + least <= 0 and id != core").select(F.least("id", "core").alias("a"), F.greatest("id", "core").alias("b"))
    )
    labels = components(links.unionByName(sure), "a", "b").withColumnRenamed("node", "id")
    tokens = found.filter("rest > 0").join(labels, "id", "left").withColumn("component", F.coalesce("component", "id"))
    met = tokens.groupBy("crowd", "s").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high").select("crowd", "s")
    tokens = settle(tokens.join(met, ["crowd", "s"]))
    fits = (
        (F.col("x.id") < F.col("y.id"))
        & (F.col("x.component") != F.col("y.component"))
        & (2 * (100 + percent) * F.least("x.rest", "y.rest") >= F.col("x.excess") + F.col("y.excess"))
    )
    same = (F.col("x.crowd") == F.col("y.crowd")) & (F.col("x.s") == F.col("y.s"))
    apart = tokens.alias("x").join(tokens.alias("y"), same & fits).select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct()
    return sure, apart
