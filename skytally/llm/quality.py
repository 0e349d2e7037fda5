"""Text quality by positive-unlabelled learning: trusted good texts against unlabelled web text."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm.words import text_slices, word_edges

#: Measures of a text, each a number that does not depend on its language.
MEASURES = (
    "log_words", "word_length", "distinct_share", "repeat_share", "top_share",
    "sign_share", "sign_tail_share", "upper_share", "no_letter_share", "digit_share", "line_words", "letter_pairs",
)
#: Quantiles of the sample at which each measure is cut into steps, closest at both ends, where poor texts lie.
CUTS = (0.005, 0.01, 0.02, 0.035, 0.05, 0.075, 0.1, 0.15, 0.3, 0.5, 0.7, 0.85, 0.9, 0.925, 0.95, 0.965, 0.98, 0.99, 0.995)
STEPS = len(CUTS)
#: Texts that a model learns from at most, of either kind.
MAX_ROWS = 20_000


@dataclass(frozen=True)
class QualityModel:
    """Cuts of each measure, one weight per step, the bias, and the estimated share of good texts."""

    cuts: np.ndarray
    weights: np.ndarray
    bias: float
    prior: float


def measure(texts: pa.Array) -> np.ndarray:
    """One row of `MEASURES` per text; all zero for a text without words."""
    lists = pc.ascii_split_whitespace(texts)
    edges = word_edges(lists)
    coded = lists.flatten().dictionary_encode()
    codes, words = np.asarray(coded.indices, dtype=np.int64), coded.dictionary
    number = lambda x: np.asarray(x, dtype=np.float64)
    size = number(pc.utf8_length(words))
    letters = number(pc.count_substring_regex(words, r"\pL"))
    digits = number(pc.count_substring_regex(words, r"\pN"))
    signs = size - letters - digits
    per_word = np.stack([
        size,
        signs / np.maximum(size, 1),
        number(pc.match_substring_regex(words, r"[^\pL\pN]{2}$")),
        number(pc.match_substring_regex(words, r"^[^\p{Ll}]*\p{Lu}[^\p{Ll}]*\p{Lu}[^\p{Ll}]*$")),
        number(letters == 0),
        digits / np.maximum(size, 1),
    ])
    n = np.diff(edges)
    some = np.maximum(n, 1)
    out = np.zeros((len(lists), len(MEASURES)))
    sums = np.concatenate((np.zeros((len(per_word), 1)), np.cumsum(per_word[:, codes], axis=1)), axis=1)
    means = ((sums[:, edges[1:]] - sums[:, edges[:-1]]) / some).T
    again = np.concatenate(([False], codes[1:] == codes[:-1])).astype(np.float64) if len(codes) else np.zeros(0)
    repeats = np.concatenate(([0.0], np.cumsum(again)))
    lines = number(pc.count_substring(texts, "\n")) + 1
    for i, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
        if b > a:
            _, counts = np.unique(codes[a:b], return_counts=True)
            pairs = np.unique(codes[a : b - 1] * len(words) + codes[a + 1 : b])
            out[i, 2], out[i, 4], out[i, 11] = len(counts) / (b - a) ** 0.85, counts.max() / (b - a), len(pairs) / max(1, b - a - 1)
    out[:, 0], out[:, 1], out[:, 3] = np.log1p(n), means[:, 0], (repeats[edges[1:]] - repeats[edges[:-1]]) / some
    out[:, 5:10], out[:, 10] = means[:, 1:6], n / lines
    return out * (n > 0)[:, None]


def _steps(values: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Step of each measure, as positions in one vector of weights."""
    return np.stack([np.searchsorted(c, v, side="right") + i * (STEPS + 1) for i, (c, v) in enumerate(zip(cuts, values.T, strict=True))], axis=1)


def _descend(good: np.ndarray, web: np.ndarray, size: int, prior: float | None, rounds: int = 400) -> np.ndarray:
    """Weights, bias last, of least logistic risk by Adam.

    With a prior: the non-negative risk. Of the web texts' risk as bad ones, the part due to good
    texts is known from the trusted ones and taken off. When what is left falls below zero, the
    model has begun to fit noise, and the step goes back up instead. Without a prior: good against web.
    """
    w, m, v = np.zeros(size + 1), np.zeros(size + 1), np.zeros(size + 1)

    def pull(rows: np.ndarray, by: np.ndarray) -> np.ndarray:
        grad = np.bincount(rows.ravel(), weights=np.repeat(by, rows.shape[1]), minlength=size + 1)
        grad[size] = by.sum()
        return grad / max(1, len(rows))

    for t in range(1, rounds + 1):
        fg, fw = w[good].sum(axis=1) + w[size], w[web].sum(axis=1) + w[size]
        pg, pw = 1 / (1 + np.exp(-fg)), 1 / (1 + np.exp(-fw))
        if prior is None:
            grad = pull(good, pg - 1) + pull(web, pw)
        else:
            bad = pull(web, pw) - prior * pull(good, pg)
            left = np.logaddexp(0, fw).mean() - prior * np.logaddexp(0, fg).mean()
            grad = prior * pull(good, pg - 1) + bad if left >= 0 else -bad
        grad += 1e-4 * w
        m, v = 0.9 * m + 0.1 * grad, 0.999 * v + 0.001 * grad**2
        w = w - 0.05 * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
    return w


def estimate_prior(good: np.ndarray, web: np.ndarray) -> float:
    """Share of good texts among web texts, from scores of both that rise with quality.

    Above any threshold, the web's share of texts is at least the prior times that of good texts,
    and equal where no bad text scores so high. So the least ratio, over thresholds that half of
    the good texts reach, estimates the prior.
    """
    cuts = np.quantile(good, np.linspace(0.02, 0.5, 25))
    ratios = [(web >= c).mean() / (good >= c).mean() for c in cuts]
    return float(np.clip(min(ratios), 0.05, 0.99))


def learn(good: np.ndarray, web: np.ndarray) -> QualityModel:
    """Model from measures of trusted good texts and of unlabelled ones; with neither, it finds all texts good."""
    if not len(good) or not len(web):
        return QualityModel(np.zeros((len(MEASURES), STEPS)), np.zeros(len(MEASURES) * (STEPS + 1)), 1.0, 1.0)
    both = np.concatenate((good, web))
    cuts = np.quantile(both, CUTS, axis=0).T
    size = len(MEASURES) * (STEPS + 1)
    g, u = _steps(good, cuts), _steps(web, cuts)
    first = _descend(g[::2], u[::2], size, None)
    held_g, held_u = (g[1::2], u[1::2]) if len(g) > 1 and len(u) > 1 else (g, u)
    prior = estimate_prior(first[held_g].sum(axis=1), first[held_u].sum(axis=1))
    weights = _descend(g, u, size, prior)
    return QualityModel(cuts, weights[:-1], float(weights[-1]), prior)


def _measured(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole)):
            yield pa.record_batch([batch.column("id"), pa.array(list(measure(batch.column("text"))), pa.list_(pa.float64()))], ["id", "measures"])

    return rows.mapInArrow(measured, "id long, measures array<double>")


def fit(good: DataFrame, web: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, max_rows: int = MAX_ROWS) -> QualityModel:
    """Learn from trusted good texts and unlabelled web texts, at most about `max_rows` of each.

    Rows are picked by a hash of their id; only their twelve measures reach the driver.
    """

    def sample(df: DataFrame) -> np.ndarray:
        share = min(1.0, max_rows / max(1, df.count()))
        part = df.filter(F.pmod(F.xxhash64(id_col, F.lit(13)), F.lit(1 << 30)) < F.lit(int(share * (1 << 30))))
        found = _measured(part, id_col, text_col).toPandas().sort_values("id")["measures"]
        return np.stack(found.to_numpy()) if len(found) else np.zeros((0, len(MEASURES)))

    return learn(sample(good), sample(web))


def score(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`<id_col>`, `score` (0 to 1, higher: more likely good) and `predicted` (1 from 0.5 on) of every row.

    Only the whole text counts; null texts count as empty.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole)):
            yield pa.record_batch([batch.column("id"), pa.array(scores(batch.column("text"), model))], ["id", "score"])

    return rows.mapInArrow(scored, "id long, score double").select(
        F.col("id").alias(id_col), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def scores(texts: pa.Array, model: QualityModel) -> np.ndarray:
    raw = model.weights[_steps(measure(texts), model.cuts)].sum(axis=1) + model.bias
    return 1 / (1 + np.exp(-np.clip(raw, -30, 30)))
