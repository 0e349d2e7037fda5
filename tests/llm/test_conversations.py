"""Conversation repair against brute force over all edits. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from functools import cache
from itertools import product

import pytest

from skytally.llm import conversations as C

SCHEMA = "conv_id long, turn long, role string, text string, id string, nth int"


def _faults(rows):
    seen, out = set(), []
    for role, text in rows:
        solid = re.sub(r"[\x20\x09-\x0D]+\Z", "", text)
        out.append("blank" if not solid else "duplicate" if (role, text) in seen else "truncated" if solid[-1] not in ".!?" else "")
        seen.add((role, text))
    return out


@cache
def _brute(rows, most_inserts=2):
    """Cost, audit and result of the best of all edits with up to some inserts before each row and at the end."""
    best = None
    gaps = range(most_inserts + 1)
    for edits in product("KRD", repeat=len(rows)):
        for inserts in product(gaps, repeat=len(rows) + 1):
            letters = "".join("I" * n + e for n, e in zip(inserts, (*edits, ""), strict=True))
            cost, left, at, legal = 0, [], 0, True
            for letter in letters:
                due = "assistant" if left and left[-1][0][:1] == "u" else "user"
                if letter == "I":
                    cost, left = cost + 3, [*left, (due, "")]
                    continue
                (role, text), fault = rows[at], _faults(rows)[at]
                at += 1
                if letter == "D":
                    cost += 4
                    continue
                legal &= fault not in ("blank", "duplicate")
                cost += 3 * (fault == "truncated") + 3 * (letter == "R")
                left = [*left, (due if letter == "R" else role, text)]
            if legal and re.fullmatch(r"(s?(ua)+)?", "".join(r[:1] or "?" for r, _ in left)) and (best is None or (cost, letters) < best[:2]):
                best = cost, letters, left
    return best


def _conversations(rng, count, most):
    roles = ["user"] * 4 + ["assistant"] * 3 + ["system", "tool", ""]
    texts = ["Yes.", "No!", "Why?", "and then", " ", "", "Well. ", "a.", "b."]
    return [tuple((rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(1, most))) for _ in range(count)]


@pytest.mark.parametrize("span", [5000, 1, 2])
def test_edits_equal_brute_force(monkeypatch, span):
    monkeypatch.setattr(C, "SPAN_ROWS", span)
    for rows in _conversations(random.Random(4), 40, 4):
        coded = [(i, role[:1], fault, 1) for i, ((role, _), fault) in enumerate(zip(rows, _faults(rows), strict=True))]
        cost, audit = C.joined([ways for _, ways in C.spans(coded)])
        assert (cost, audit, [x[1:] for x in C.replay(audit, rows)]) == _brute(rows), rows


def test_long_ties_do_not_depend_on_spans_or_on_hashes(monkeypatch):
    """Many user turns in a row can be repaired in many ways of equal cost."""
    rng = random.Random(2)
    coded = [(i, rng.choice("uuuuas"), rng.choice(["", "", "truncated"]), 1) for i in range(700)]
    whole = C.joined([ways for _, ways in C.spans(coded)])
    monkeypatch.setattr(C, "_PRIME", 5)  # nearly all hashes collide
    assert C.joined([ways for _, ways in C.spans(coded)]) == whole
    monkeypatch.setattr(C, "SPAN_ROWS", 23)
    assert C.joined([ways for _, ways in C.spans(coded)]) == whole


def test_copies_beyond_a_span_are_deleted_at_once(monkeypatch):
    rows = [(0, "u", "", 1), (1, "a", "", 9), (2, "u", "truncated", 1)]
    whole = list(C.spans(rows))
    monkeypatch.setattr(C, "SPAN_ROWS", 4)
    parts = list(C.spans(rows))
    assert len(parts) > 2 and C.joined([w for _, w in parts]) == C.joined([w for _, w in whole])
    tally = C.Tally()
    for found, _ in parts:
        tally.add(found)
    assert tally == whole[0][0]


def test_tables_are_audited_and_repaired(spark):
    """Null turns, roles, texts and ids, repeated rows, a gap in the turns and columns whose names are used inside."""
    rng = random.Random(8)
    table = {i: [(t + (t > 1) * 2, *row) for t, row in enumerate(rows)] for i, rows in enumerate(_conversations(rng, 60, 3))}
    table[100] = [(None, "user", "Hi."), (0, "assistant", "Ho."), (0, "assistant", "Ho."), (7, None, None)]
    table[None] = [(0, "user", "Alone?")]
    rows = [(i, *row, "x", 1) for i, own in table.items() for row in own]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = C.audits(turns)
    left = C.repaired(turns, found)
    got = {r["conv_id"]: r for r in found.collect()}
    digests = {r["conv_id"]: r["repaired_sha256"] for r in C.transcript_digests(left).collect()}
    assert set(got) == set(table)
    for i, own in table.items():
        pairs = tuple((role or "", text or "") for _, role, text in own)
        cost, audit, kept = _brute(pairs)
        faults, numbers = _faults(pairs), {t for t, *_ in own if t is not None}
        initials = [r[:1] for r, _ in pairs]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        gaps = max(numbers) - min(numbers) + 1 - len(numbers)
        counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert tuple(got[i])[1:] == (gaps, *counts, illegal, cost, audit), (i, own)
        lines = "\n".join(f"{r}:{t}" for r, t in kept)
        assert digests.get(i, hashlib.sha256(b"").hexdigest()) == hashlib.sha256(lines.encode()).hexdigest()
    assert C.audits(turns.limit(0)).count() == C.repaired(turns.limit(0), found.limit(0)).count() == 0
