"""Repair of conversations: the cheapest edits that give each one complete user and assistant turns.

An audit is the string of a conversation's edits in order: K keeps a row, R gives it the role that
is due, D deletes it and I inserts an empty turn of the role that is due. What is left must be empty
or read: at most one system turn, then user and assistant in turn, ending with the assistant.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby, islice, repeat, takewhile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_type
from pyspark.sql.types import StructField, StructType

from skytally.llm.frames import settle
from skytally.llm.words import text_slices

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST = INSERT_COST = TRUNCATED_COST = 3
DELETE_COST = 4
#: Rows whose audits one search holds; longer conversations are searched in spans that are then joined.
SPAN_ROWS = 5_000
_SPACE = " \t\n\x0b\x0c\r"

#: What a repaired conversation can end with so far: nothing, a system, a user or an assistant turn.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
#: The end after a kept row, by the end before it and the row's initial.
_KEPT = {(EMPTY, "s"): SYSTEM, (EMPTY, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
#: The end after an inserted turn or a row given the role that is due.
_DUE = (USER, USER, ASSISTANT, USER)
ROLE_DUE = ("user", "user", "assistant", "user")

_PRIME, _BASE = (1 << 61) - 1, 0x1F35_9A7D_03C4_E6B1


class Audit:
    """Edits so far: the last one and, shared with other audits, those before it.

    `above[k]` is the audit 2**k edits ago. The rolling hash tells whole audits apart.
    """

    __slots__ = ("letter", "size", "hash", "above", "twin")

    def __init__(self, before: Audit | None = None, letter: str = ""):
        self.letter, self.twin, self.size, self.hash, self.above = letter, self, 0, 0, ()
        if before is not None:
            self.size, self.hash = before.size + 1, (before.hash * _BASE + ord(letter)) % _PRIME
            above = [before]
            while len(above[-1].above) >= len(above):
                above.append(above[-1].above[len(above) - 1])
            self.above = tuple(above)

    def ancestor(self, size: int) -> Audit:
        """The first `size` edits."""
        found = self
        while found.size > size:
            found = found.above[(found.size - size).bit_length() - 1]
        return found

    def text(self) -> str:
        letters, at = [], self
        while at.above:
            letters.append(at.letter)
            at = at.above[0]
        return "".join(reversed(letters))


def _equal(a: Audit, b: Audit) -> bool:
    """Whether two audits of one size have the same edits, compared one by one; what was found equal is remembered."""
    walked = []
    while a.twin is not b.twin:
        if a.letter != b.letter:
            return False
        walked.append((a, b))
        a, b = a.above[0], b.above[0]
    for x, y in walked:
        y.twin = x.twin
    return True


def before(a: Audit, b: Audit) -> bool:
    """Whether `a` comes before `b` as a string: a search for the longest prefix of equal hashes, then verified."""
    size = min(a.size, b.size)
    x, y = a.ancestor(size), b.ancestor(size)
    if x.hash == y.hash and _equal(x, y):
        return a.size < b.size
    if x.hash != y.hash:
        for k in reversed(range(len(x.above))):
            if k < len(x.above) and x.above[k].hash != y.above[k].hash:
                x, y = x.above[k], y.above[k]
        if _equal(x.above[0], y.above[0]):
            return x.letter < y.letter
    return a.text() < b.text()  # two prefixes share a hash


#: For each end, the cost and the edits of the best way there; None where there is no way.
Ways = list[tuple[int, Audit] | None]


def _better(old: tuple[int, Audit] | None, way: tuple[int, Audit], letter: str, cost: int) -> tuple[int, Audit]:
    """The cheaper of a known way and another one with one more edit; ties go to the first audit as a string."""
    total = way[0] + cost
    if old is not None and old[0] < total:
        return old
    new = total, Audit(way[1], letter)
    return new if old is None or total < old[0] or before(new[1], old[1]) else old


def with_inserts(ways: Ways) -> Ways:
    """The best ways if turns may be inserted now. Two at most can help."""
    out = list(ways)
    for end in (EMPTY, SYSTEM, ASSISTANT):
        if ways[end]:
            out[USER] = _better(out[USER], ways[end], INSERT, INSERT_COST)
    if out[USER]:
        out[ASSISTANT] = _better(out[ASSISTANT], out[USER], INSERT, INSERT_COST)
    return out


def step(ways: Ways, initial: str, must_go: bool, truncated: bool) -> Ways:
    """The best ways after one more row."""
    out: Ways = [None] * 4
    extra = TRUNCATED_COST * truncated
    for end, way in enumerate(with_inserts(ways)):
        if way is None:
            continue
        out[end] = _better(out[end], way, DELETE, DELETE_COST)
        if not must_go:
            out[_DUE[end]] = _better(out[_DUE[end]], way, REROLE, REROLE_COST + extra)
            if (kept := _KEPT.get((end, initial))) is not None:
                out[kept] = _better(out[kept], way, KEEP, extra)
    return out


@dataclass
class Route:
    """Strings of edits, one after another, shared with other routes like the edits of an audit."""

    last: str = ""
    earlier: Route | None = None

    def parts(self) -> Iterator[Route]:
        at = self
        while at is not None:
            yield at
            at = at.earlier

    def text(self, other: Route | None = None) -> str:
        """All edits or, with another route, those after the last part that both share."""
        shared = {id(x) for x in other.parts()} if other else ()
        return "".join(reversed([x.last for x in takewhile(lambda x: id(x) not in shared, self.parts())]))


def _first(old: tuple[int, Route] | None, new: tuple[int, Route]) -> tuple[int, Route]:
    if old is None or new[0] != old[0]:
        return new if old is None or new[0] < old[0] else old
    return new if new[1].text(old[1]) < old[1].text(new[1]) else old


#: A way through some rows: the ends before and after them, its cost and its edits.
Way = tuple[int, int, int, str]


def joined(spans: Iterable[list[Way]]) -> tuple[int, str]:
    """Cost and audit of a conversation from the ways through its spans, in order."""
    ways: dict[int, tuple[int, Route]] = {EMPTY: (0, Route())}
    for span in spans:
        after: dict[int, tuple[int, Route]] = {}
        for start, end, cost, text in span:
            if start in ways:
                after[end] = _first(after.get(end), (ways[start][0] + cost, Route(text, ways[start][1])))
        ways = after
    for end, text in ((SYSTEM, 2 * INSERT), (USER, INSERT)):
        if end in ways:
            ways[ASSISTANT] = _first(ways.get(ASSISTANT), (ways[end][0] + len(text) * INSERT_COST, Route(text, ways[end][1])))
    cost, route = _first(ways.get(EMPTY), ways[ASSISTANT]) if ASSISTANT in ways else ways[EMPTY]
    return cost, route.text()


@dataclass
class Tally:
    """What some neighbouring rows hold. `illegal` counts neighbours whose roles do not follow each other."""

    blank: int = 0
    duplicate: int = 0
    truncated: int = 0
    illegal: int = 0
    turns: int = 0
    low: int | None = None
    high: int | None = None
    first: str | None = None
    last: str | None = None

    def add(self, later: Tally) -> None:
        """Take in the rows that follow."""
        for name in ("blank", "duplicate", "truncated", "illegal", "turns"):
            setattr(self, name, getattr(self, name) + getattr(later, name))
        self.illegal += self.last is not None and self.last + later.first not in ("su", "ua", "au")
        self.turns -= self.high is not None and self.high == later.low
        self.low = later.low if self.low is None else self.low
        self.high = self.high if later.high is None else later.high
        self.first, self.last = later.first if self.first is None else self.first, later.last

    @property
    def gaps(self) -> int:
        """Numbers missing between the first and the last turn."""
        return 0 if self.low is None else self.high - self.low + 1 - self.turns


def _row_tally(turn: int | None, initial: str, fault: str, times: int = 1) -> Tally:
    numbered = turn is not None
    return Tally(**({fault: times} if fault else {}), illegal=times - 1, turns=int(numbered), low=turn, high=turn, first=initial, last=initial)


def spans(rows: Iterable[tuple[int | None, str, str, int]], starts: Iterable[int] = (EMPTY,)) -> Iterator[tuple[Tally, list[Way]]]:
    """Tally and ways of the neighbouring rows (turn, initial, fault, copies) of a conversation, a span at a time."""
    tally, count = Tally(), 0
    fresh = lambda among: {s: [(0, Audit()) if e == s else None for e in range(4)] for s in among}
    ways = fresh(starts)

    def ended() -> tuple[Tally, list[Way]]:
        return tally, [(s, e, way[0], way[1].text()) for s, found in ways.items() for e, way in enumerate(found) if way]

    for turn, initial, fault, copies in rows:
        again = "blank" if fault == "blank" else "duplicate"
        single = min(copies, SPAN_ROWS)
        for found in chain([fault], repeat(again, single - 1)):
            if count == SPAN_ROWS:
                yield ended()
                tally, count, ways = Tally(), 0, fresh(range(4))
            tally.add(_row_tally(turn, initial, found))
            ways = {s: step(w, initial, found in ("blank", "duplicate"), found == "truncated") for s, w in ways.items()}
            count += 1
        if rest := copies - single:  # all of them go, whatever comes before
            yield ended()
            yield _row_tally(turn, initial, again, rest), [(e, e, rest * DELETE_COST, DELETE * rest) for e in range(4)]
            tally, count, ways = Tally(), 0, fresh(range(4))
    if count:
        yield ended()


_ORDER = ["id", "turn", "role", "said"]
_TALLY = [("blank", pa.int64()), ("duplicate", pa.int64()), ("truncated", pa.int64()), ("illegal", pa.int64()), ("turns", pa.int64()),
          ("low", pa.int64()), ("high", pa.int64()), ("first", pa.string()), ("last", pa.string())]
_WAYS = [("start", pa.list_(pa.int32())), ("end", pa.list_(pa.int32())), ("cost", pa.list_(pa.int64())), ("text", pa.list_(pa.string()))]
_SPAN = [("turn", pa.int64()), ("role", pa.string()), ("said", pa.string()), ("nth", pa.int64()), *_TALLY, *_WAYS]
_AUDIT = [*((c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string())]
_REPAIRED = [("position", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())]


def _by_conversation(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[dict]]]:
    return groupby((row for batch in batches for row in batch.to_pylist()), key=lambda row: row["id"])


def _in_batches(rows: Iterable[dict], kind: pa.DataType, columns: list[tuple[str, pa.DataType]], most: int = 2_000) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    while part := list(islice(rows, most)):
        yield pa.RecordBatch.from_pylist(part, pa.schema([("id", kind), *columns]))


def _searched(kind: pa.DataType, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of a task's sorted rows. Only its first conversation can have begun in an earlier task."""

    def found() -> Iterator[dict]:
        for number, (_, own) in enumerate(_by_conversation(batches)):
            first = next(own)
            coded = ((r["turn"], r["role"][:1], r["fault"], r["copies"]) for r in chain([first], own))
            for nth, (tally, ways) in enumerate(spans(coded, (EMPTY,) if number else range(4))):
                start, end, cost, text = zip(*ways, strict=True)
                yield {c: first[c] for c in _ORDER} | {"nth": nth} | vars(tally) | {"start": start, "end": end, "cost": cost, "text": text}

    return _in_batches(found(), kind, _SPAN)


def _audited(kind: pa.DataType, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation from its sorted spans."""

    def found() -> Iterator[dict]:
        for own_id, own in _by_conversation(batches):
            tally, ways = Tally(), []
            for row in own:
                tally.add(Tally(**{c: row[c] for c, _ in _TALLY}))
                ways.append(list(zip(*(row[c] for c, _ in _WAYS), strict=True)))
            cost, audit = joined(ways)
            yield {"id": own_id, "gaps": tally.gaps, **vars(tally), "cost": cost, "audit": audit}

    return _in_batches(found(), kind, _AUDIT)


def replay(audit: str, rows: Iterable[tuple[str, str]]) -> Iterator[tuple[str, str, str]]:
    """The turns (edit, role, text) that an audit leaves of a conversation's (role, text)."""
    end, rows = EMPTY, iter(rows)
    for edit in audit:
        if edit == INSERT:
            role, text = ROLE_DUE[end], ""
        else:
            role, text = next(rows)
            if edit == DELETE:
                continue
            role = ROLE_DUE[end] if edit == REROLE else role
        end = _KEPT[end, role[0]]
        yield edit, role, text


def _replayed(kind: pa.DataType, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What is left of each conversation, whose audit comes as the first of its rows."""

    def found() -> Iterator[dict]:
        for own_id, own in _by_conversation(part for batch in batches for part in text_slices(batch)):
            audit = next(own)["text"]
            for position, (edit, role, text) in enumerate(replay(audit, ((r["role"], r["text"]) for r in own))):
                yield {"id": own_id, "position": position, "edit": edit, "role": role, "text": text}

    return _in_batches(found(), kind, _REPAIRED, 200)


def _digested(kind: pa.DataType, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def found() -> Iterator[dict]:
        for own_id, own in _by_conversation(batches):
            digest = hashlib.sha256()
            for row in own:
                digest.update(f"{chr(10) if row['position'] else ''}{row['role']}:{row['text']}".encode())
            yield {"id": own_id, "repaired_sha256": digest.hexdigest()}

    return _in_batches(found(), kind, [("repaired_sha256", pa.string())])


def _run(step: Callable, rows: DataFrame, columns: list[tuple[str, pa.DataType]]) -> DataFrame:
    kind = rows.schema["id"].dataType
    own = [StructField("id", kind), *(StructField(c, from_arrow_type(t)) for c, t in columns)]
    return rows.mapInArrow(partial(step, to_arrow_type(kind)), StructType(own))


def _rows(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    return turns.select(F.col(id_col).alias("id"), F.col(turn_col).cast("long").alias("turn"), role.alias("role"), F.sha2(text, 256).alias("said"), text.alias("text"))


def audits(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Faults of every conversation and its cheapest repair.

    Returns `<id_col>`; `gaps`, the numbers missing between its first and last turn; how many rows are
    `blank`, else `duplicate` (role and text seen earlier), else `truncated` (not ending with . ! or ?);
    `illegal`, the neighbours whose roles do not follow each other; `cost` and `audit`, the cheapest
    edits, ties to the first as a string. Blank and duplicate rows have to go.

    Rows are taken by turn, nulls first, those of one turn by role, then by a digest of the text. Null
    roles and texts count as empty, and rows with a null id are one conversation. An empty table gives
    an empty result. Repeated rows travel once, with their number. Sorted rows are dealt out evenly, so
    a conversation of any length is searched by many tasks in spans; only their edits meet in one.
    """
    trimmed = F.rtrim("text", F.lit(_SPACE))
    fault = F.when(trimmed == "", "blank").when(~F.right(trimmed, F.lit(1)).isin(".", "!", "?"), "truncated").otherwise("")
    rows = _rows(turns, id_col, turn_col, role_col, text_col).withColumn("fault", fault)
    coded = settle(rows.groupBy(*_ORDER, "fault").agg(F.count(F.lit(1)).alias("copies")))
    earliest = F.min(F.struct(F.col("turn").isNotNull().alias("numbered"), "turn"))
    said = coded.groupBy("id", "role", "said").agg(earliest.alias("earliest"), F.count(F.lit(1)).alias("times")).filter("times > 1")
    said = said.select(*(F.col(c).alias(f"_{c}") for c in ("id", "role", "said")), F.col("earliest.turn").alias("_turn"))
    same = F.col("id").eqNullSafe(F.col("_id")) & (F.col("role") == F.col("_role")) & (F.col("said") == F.col("_said"))
    later = F.col("_said").isNotNull() & ~F.col("turn").eqNullSafe(F.col("_turn"))
    judged = coded.join(said, same, "left").select(*_ORDER, F.when(later & (F.col("fault") != "blank"), "duplicate").otherwise(F.col("fault")).alias("fault"), "copies")
    found = _run(_searched, judged.repartitionByRange(*_ORDER).sortWithinPartitions(*_ORDER), _SPAN)
    return _run(_audited, found.repartition("id").sortWithinPartitions(*_ORDER, "nth"), _AUDIT).withColumnRenamed("id", id_col)


def repaired(turns: DataFrame, found: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The turns that the audits `found` leave: `<id_col>`, `position` (from 0), `edit`, `role` and `text`.

    Those of a conversation follow each other in one partition, in order. They pass through it a
    batch at a time, so that its length does not matter for memory.
    """
    rows = _rows(turns, id_col, turn_col, role_col, text_col).withColumn("nth", F.lit(1))
    heads = found.select(F.col(id_col).alias("id"), *(F.lit(None).cast(t).alias(c) for c, t in (("turn", "long"), ("role", "string"), ("said", "string"))), F.col("audit").alias("text"), F.lit(0).alias("nth"))
    together = heads.unionByName(rows).repartition("id").sortWithinPartitions("id", "nth", "turn", "role", "said")
    return _run(_replayed, together, _REPAIRED).withColumnRenamed("id", id_col)


def transcript_digests(left: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """SHA-256 of each repaired conversation as lines of `role:text`; those with no turn left have no row."""
    return _run(_digested, left.withColumnRenamed(id_col, "id"), [("repaired_sha256", pa.string())]).withColumnRenamed("id", id_col)
