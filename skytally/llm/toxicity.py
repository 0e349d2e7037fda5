"""Toxicity by FTRL-proximal logistic regression over hashed word n-grams and skip-grams."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.llm.frames import settle
from skytally.llm.words import hash_strings, mixed, text_slices, word_edges

#: Hashed features; the model has one weight for each at most.
DIMENSIONS = 1 << 20
#: Lengths of word beginnings that count as words of their own, so that inflected forms share a weight.
STEMS = (4, 5, 6)
#: Labelled rows that a model learns from at most.
MAX_ROWS = 40_000
#: Rows of one learner; the weights of several are averaged.
ROWS_PER_LEARNER = 10_000
PASSES = 6
#: Signs cut from both ends of a word.
_SIGNS = ".,;:!?…\"'()[]{}*#$%&|«»„“”‘’-_/"


@dataclass(frozen=True)
class Ftrl:
    """Settings of FTRL-proximal: learning rate alpha / (beta + root of squared gradients), and both penalties."""

    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 3.0
    l2: float = 0.001


@dataclass(frozen=True)
class ToxicityModel:
    """Non-zero weights by feature, and the bias: small enough to send to every executor."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


class Features:
    """Hashed features of the texts of a slice, token by token.

    Each token brings its word and the word's beginnings (`single`, by distinct word), its pair with
    the next word and its pair with the word after that (`pairs`, by token; the last tokens of a
    text lack some, marked by `whole`). A feature's value is its share of the text's tokens.
    """

    def __init__(self, texts: pa.Array):
        lists = pc.ascii_split_whitespace(texts)
        coded = lists.flatten().dictionary_encode()
        words = pc.utf8_trim(pc.utf8_lower(coded.dictionary), _SIGNS)
        hashes = hash_strings(words)
        mask = np.uint64(DIMENSIONS - 1)
        starts = [mixed(hash_strings(pc.utf8_slice_codeunits(words, 0, k)), np.zeros(1, np.uint64), k) for k in STEMS]
        self.single = np.stack([hashes & mask, *(s & mask for s in starts)]).astype(np.int64)
        self.codes = np.asarray(coded.indices, dtype=np.int64)
        self.edges = word_edges(lists)
        self.pairs, self.whole = [], []
        tokens = hashes[self.codes]
        text_of = np.repeat(np.arange(len(lists)), np.diff(self.edges))
        for gap in (1, 2):
            pair = np.zeros(len(tokens), dtype=np.int64)
            whole = np.zeros(len(tokens), dtype=bool)
            if len(tokens) > gap:
                pair[:-gap] = mixed(tokens[:-gap], tokens[gap:], 100 + gap) & mask
                whole[:-gap] = text_of[:-gap] == text_of[gap:]
            self.pairs.append(pair)
            self.whole.append(whole)

    def of(self, text: int) -> tuple[np.ndarray, np.ndarray]:
        """Features and values of one text."""
        a, b = self.edges[text], self.edges[text + 1]
        if a == b:
            return np.empty(0, np.int64), np.empty(0)
        found = [self.single[:, self.codes[a:b]].ravel(), *(p[a:b][w[a:b]] for p, w in zip(self.pairs, self.whole, strict=True))]
        features, counts = np.unique(np.concatenate(found), return_counts=True)
        return features, counts * (VALUE_SCALE / (b - a))

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Weighted sum of the features of each text."""
        tokens = weights[self.single].sum(axis=0)[self.codes]
        for pair, whole in zip(self.pairs, self.whole, strict=True):
            tokens = tokens + weights[pair] * whole
        total = np.concatenate(([0.0], np.cumsum(tokens, dtype=np.float64)))
        size = np.maximum(np.diff(self.edges), 1)
        return (total[self.edges[1:]] - total[self.edges[:-1]]) * (VALUE_SCALE / size)


#: Value of a feature that every token of a text has.
VALUE_SCALE = 50.0


def learn(examples: list[tuple[np.ndarray, np.ndarray, int]], settings: Ftrl = Ftrl(), passes: int = PASSES) -> tuple[np.ndarray, float]:
    """Weights and bias after some passes of FTRL-proximal over (features, values, label)."""
    z, n = np.zeros(DIMENSIONS + 1), np.zeros(DIMENSIONS + 1)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        pull = np.sign(z[at]) * settings.l1 - z[at]
        return np.where(np.abs(z[at]) <= settings.l1, 0.0, pull / ((settings.beta + np.sqrt(n[at])) / settings.alpha + settings.l2))

    order = np.random.default_rng(7)
    for _ in range(passes):
        for i in order.permutation(len(examples)):
            features, values, label = examples[i]
            at, x = np.append(features, DIMENSIONS), np.append(values, 1.0)
            w = weights(at)
            gradient = (_sigmoid(float(w @ x)) - label) * x
            grown = n[at] + gradient**2
            z[at] += gradient - (np.sqrt(grown) - np.sqrt(n[at])) / settings.alpha * w
            n[at] = grown
    found = weights(slice(None))
    return found[:-1], float(found[-1])


def _sigmoid(x: float) -> float:
    return 1 / (1 + math.exp(-max(-30.0, min(30.0, x))))


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, tuple[np.ndarray, np.ndarray, int]]]:
    """Learner and example of each row, in half the room that 64-bit numbers take."""
    for batch in (part for whole in batches for part in text_slices(whole)):
        texts = Features(batch.column("text"))
        for i, (label, learner) in enumerate(zip(batch.column("label").to_pylist(), batch.column("learner").to_pylist(), strict=True)):
            features, values = texts.of(i)
            yield learner, (features.astype(np.int32), values.astype(np.float32), label)


def fit(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "label",
    *, settings: Ftrl = Ftrl(), max_rows: int = MAX_ROWS,
) -> ToxicityModel:
    """Learn from those `docs` that `labels` marks 0 or 1; labels that are null are left out.

    At most `max_rows` labels, picked by a hash of the id, are sent to the scan of the texts, so that no
    other text leaves it. They are dealt to learners of about `ROWS_PER_LEARNER`, one at a time in a task,
    whose weights are averaged. Rows are learned in the order of their ids, so equal tables give equal
    models. Without any labelled row, all weights are zero.
    """
    draw = F.pmod(F.xxhash64(id_col, F.lit(11)), F.lit(1 << 30))
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"), draw.alias("draw")).dropna()
    picked = settle(known.orderBy("draw", "id", "label").limit(max_rows))
    learners = max(1, picked.count() // ROWS_PER_LEARNER)
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    sample = texts.join(F.broadcast(picked), "id").withColumn("learner", F.pmod("draw", F.lit(learners)))

    def learner(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, own in groupby(_examples(batches), key=lambda x: x[0]):
            weights, bias = learn([example for _, example in own], settings)
            used = np.flatnonzero(weights)
            yield pa.record_batch([np.append(used, -1), np.append(weights[used], bias)], ["feature", "weight"])

    dealt = sample.repartitionByRange(learners, "learner").sortWithinPartitions("learner", "id", "label", "text")
    parts = dealt.mapInArrow(learner, "feature long, weight double")
    found = parts.groupBy("feature").agg((F.sum(F.col("weight").cast("decimal(38,18)")).cast("double") / learners).alias("weight")).toPandas().sort_values("feature")
    own = found["feature"] >= 0
    return ToxicityModel(
        found.loc[own, "feature"].to_numpy(), found.loc[own, "weight"].to_numpy(), float(found.loc[~own, "weight"].sum())
    )


def score_of(text: Column, model: ToxicityModel) -> Column:
    """Toxicity of a text column, 0 to 1; a null or empty text gets the score of the bias alone."""

    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights = np.zeros(DIMENSIONS, dtype=np.float32)
        weights[model.features] = model.weights
        for batch in batches:
            parts = [np.zeros(0)]
            for part in text_slices(pa.record_batch([batch], ["text"])):
                parts.append(np.clip(Features(part.column("text")).sums(weights) + model.bias, -30, 30))
            yield pa.array(1 / (1 + np.exp(-np.concatenate(parts))))

    return F.arrow_udf(scored, "double")(F.coalesce(text.cast("string"), F.lit("")))


def score(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`<id_col>`, `score` (0 to 1, higher: more likely toxic) and `predicted` (1 from 0.5 on) of every row."""
    found = docs.select(F.col(id_col), score_of(F.col(text_col), model).alias("score"))
    return found.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
