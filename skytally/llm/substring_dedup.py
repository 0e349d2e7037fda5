"""Removal of passages that earlier documents hold, by hashes of content-defined blocks and of single windows."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm.frames import Sieve, settle
from skytally.llm.words import HashedWords, text_slices

#: Words of the runs whose least hash marks where blocks are cut.
ANCHOR_WORDS = 8


def cut_blocks(words: HashedWords, window: int) -> tuple[np.ndarray, ...]:
    """Cut the texts' windows into blocks: text, first window, number of windows, anchor.

    A window is `window` consecutive words. Its anchor is the least hash among its short runs of
    words, and neighbouring windows with one anchor form a block. The anchor is a matter of the
    window's words alone, so a passage is cut alike wherever it stands, save for its ends.
    """
    total = len(words.hashes)
    short = min(ANCHOR_WORDS, window)
    if total < window:
        none = np.empty(0, np.int64)
        return none, none, none, none
    at = np.arange(total - short + 1)
    least = words.runs(at, at + short)
    span, reach = window - short + 1, 1
    while reach < span:
        step = min(reach, span - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    text = np.repeat(np.arange(len(words.edges) - 1), np.diff(words.edges))
    at = np.flatnonzero(text[: total - window + 1] == text[window - 1 :])
    if not len(at):
        return at, at, at, at
    new = np.flatnonzero(np.concatenate(([True], (np.diff(at) != 1) | (text[at[1:]] != text[at[:-1]]) | (least[at[1:]] != least[at[:-1]]))))
    first = at[new]
    return text[first], first, np.diff(np.append(new, len(at))), least[first].view(np.int64)


def _signed(hashes: np.ndarray) -> pa.Array:
    return pa.array(hashes.view(np.int64))


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, window: int = 50) -> DataFrame:
    """Spans of words that repeat a passage of a document with a smaller id: `<id_col>`, `start`, `windows`.

    A span begins at word `start` and covers `windows` windows of `window` words each, every one of
    which also starts in an earlier document. Spans may meet or overlap. Texts that are null or
    shorter than a window have none.

    Each document's blocks are compared with those of all earlier ones. A block that stands in an
    earlier document is a span as it is. Where a repeat ends inside a block, the blocks with its
    anchor differ; only there are single windows compared, once per distinct block.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).dropna()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole)):
            words = HashedWords(batch.column("text"))
            text, first, count, anchor = cut_blocks(words, window)
            ends = first + count + window - 1
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").take(pa.array(text)), pa.array(first - words.edges[text]), pa.array(count), pa.array(anchor),
                    _signed(words.runs(first, ends)), _signed(words.runs(first, ends, 1)),
                ],
                names=["id", "start", "windows", "anchor", "one", "two"],
            )

    blocks = settle(texts.mapInArrow(cut, "id long, start long, windows long, anchor long, one long, two long"))
    index = settle(blocks.groupBy("anchor").agg(F.min("id").alias("least"), F.max("id").alias("most")).filter("least < most").select("anchor"))
    shared = settle(blocks.join(index, "anchor"))
    firsts = shared.groupBy("anchor", "one", "two").agg(F.min("id").alias("first"))
    factors = shared.join(firsts, ["anchor", "one", "two"])
    whole = factors.filter("first < id").select("id", "start", "windows")
    torn = firsts.groupBy("anchor").agg(F.min("first").alias("least"), F.max("first").alias("most")).filter("least < most").select("anchor")
    ends = factors.filter("first = id").join(torn, "anchor").groupBy("id").agg(F.collect_list(F.struct("start", "windows")).alias("spans"))
    ends = settle(ends)

    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for held in batches for part in text_slices(held)):
            words = HashedWords(batch.column("text"))
            spans = batch.column("spans")
            of = np.repeat(np.arange(batch.num_rows), np.diff(np.asarray(spans.offsets)))
            start, count = (np.asarray(spans.flatten().field(f), dtype=np.int64) for f in ("start", "windows"))
            at = np.repeat(start - (np.cumsum(count) - count), count) + np.arange(count.sum())
            of = np.repeat(of, count)
            first = at + words.edges[of]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(of)), pa.array(at), _signed(words.runs(first, first + window)), _signed(words.runs(first, first + window, 1))],
                names=["id", "start", "one", "two"],
            )

    single = settle(texts.filter(Sieve(ends, "id").admits(F.col("id"))).join(ends, "id").mapInArrow(opened, "id long, start long, one long, two long"))
    known = single.groupBy("one", "two").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first < last").drop("last")
    parts = single.join(known, ["one", "two"]).filter("first < id").select("id", "start", F.lit(1).cast("long").alias("windows"))
    return whole.unionByName(parts).withColumnRenamed("id", id_col)


def remove_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, window: int = 50, with_text: bool = False, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Every document without the words that `repeated_spans` covers.

    Returns `<id_col>`, `n_words`, `n_removed`, `kept_sha256` (of the kept words joined by one space)
    and, if asked for, `kept_text`: the text with the removed passages cut out, other white space as
    it was. The columns `keep` stay beside them. What counts as repeated depends on the input alone, not on what other documents keep.
    """
    spans = repeated_spans(docs, id_col, text_col, window=window).withColumnRenamed(id_col, "id")
    spans = settle(spans.groupBy("id").agg(F.collect_list(F.struct("start", "windows")).alias("spans")))
    touched = Sieve(spans, "id")
    others = [F.col(c).alias(f"k{i}") for i, c in enumerate(keep)]
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"), *others)
    names = ["id", *(f"k{i}" for i in range(len(keep)))]

    def untouched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from cleaned(b.filter(pa.array(~touched.known(b.column("place")))) for b in batches)

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for held in batches for part in text_slices(held)):
            out = []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans"), strict=True):
                whole = text.encode()
                words = whole.split()
                keep = np.ones(len(words), dtype=bool)
                if spans.is_valid:
                    change = np.zeros(len(words) + 1, np.int64)
                    start, count = (np.asarray(spans.values.field(f)) for f in ("start", "windows"))
                    np.add.at(change, start, 1)
                    np.add.at(change, start + count + window - 1, -1)
                    keep = np.cumsum(change)[:-1] == 0
                removed = len(words) - int(keep.sum())
                kept = [w for w, k in zip(words, keep.tolist(), strict=True) if k] if removed else words
                left = None
                if with_text:
                    left = text if not removed else _without(whole, keep)
                out.append((len(words), removed, hashlib.sha256(b" ".join(kept)).hexdigest(), left))
            columns = zip(*out, strict=True)
            types = [pa.int64(), pa.int64(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))], names=names + _COLUMNS)

    schema = texts.drop("text").schema.add("n_words", "long").add("n_removed", "long").add("kept_sha256", "string").add("kept_text", "string")
    none = F.lit(None).cast(spans.schema["spans"].dataType)
    whole = texts.withColumns({"spans": none, "place": touched.place(F.col("id"))}).mapInArrow(untouched, schema)
    found = texts.filter(touched.admits(F.col("id"))).join(spans, "id", "left").mapInArrow(cleaned, schema).unionByName(whole)
    results = _COLUMNS if with_text else _COLUMNS[:-1]
    return found.select(F.col("id").alias(id_col), *(F.col(f"k{i}").alias(c) for i, c in enumerate(keep)), *results)


_COLUMNS = ["n_words", "n_removed", "kept_sha256", "kept_text"]
_SPACE = b" \t\n\x0b\x0c\r"


def _without(text: bytes, keep: np.ndarray) -> str:
    """The text without the words not kept, each cut out with the white space before it."""
    raw = np.frombuffer(text, np.uint8)
    space = np.isin(raw, np.frombuffer(_SPACE, np.uint8))
    ends = np.flatnonzero(~space & np.append(space[1:], True)) + 1
    begins = np.concatenate(([0], ends[:-1]))
    stays = np.ones(len(raw), dtype=bool)
    for a, b in zip(begins[~keep].tolist(), ends[~keep].tolist(), strict=True):
        stays[a:b] = False
    return raw[stays].tobytes().decode().strip(_SPACE.decode())
