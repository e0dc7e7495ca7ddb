"""Repeated passages against a plain search that remembers every run of bytes."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from dealscope.llm import repeated_passages
from llm.odd_documents import odd_texts, prose, table


def plain(texts: list[tuple[int, str | None]]) -> dict[int, tuple]:
    seen, found = set(), {}
    for doc_id, text in sorted(texts):
        raw = (text or "").encode()
        gone = np.zeros(len(raw), bool)
        for n in range(len(raw) - 99):
            if (passage := raw[n:n + 100]) in seen:
                gone[n:n + 100] = True
            seen.add(passage)
        edges = np.diff(np.append(0, gone.astype(int)))
        kept = bytes(np.frombuffer(raw, np.uint8)[~gone])
        found[doc_id] = (len(raw), int(gone.sum()), int((edges == 1).sum()), hashlib.sha256(kept).hexdigest())
    return found


def texts() -> list[tuple[int, str | None]]:
    """Passages of just under, exactly and over 100 bytes in other texts, periodic texts and all odd rows with unique ids."""
    dice, passage = random.Random(8), prose(500, 200).encode("ascii").decode()
    found = {doc_id: text for doc_id, text in odd_texts() if doc_id is not None}
    for n, size in enumerate([98, 99, 100, 101, 150, 400, 99, 100] * 6):
        at = dice.randrange(500)
        found[1000 + n] = f"{prose(600 + n, dice.randrange(40))}\x00{passage[at:at + size]}\x01{prose(700 + n, dice.randrange(40))}"
    found[2000], found[2001], found[-5] = "ab" * 300, "é" * 77 + "x" + "é" * 77, passage[100:300]
    items = list(found.items())
    dice.shuffle(items)
    return items


@pytest.mark.parametrize("common", [2000, 2])
def test_equals_plain_search(spark, monkeypatch, common):
    """Also with small slices, several tasks, small suffix arrays and keys that count as common."""
    if common == 2:
        for name, value in {"COMMON": 2, "LOCAL": 1, "SLICE_BYTES": 20_000, "TASK_BYTES": 30_000, "BATCH": 300, "FAMILY": 1000}.items():
            monkeypatch.setattr(repeated_passages, name, value)
    rows = texts()
    found = repeated_passages.remaining(repeated_passages.mark_repeats(table(spark, rows).repartition(5))).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: tuple(r)[1:] for r in found} == plain(rows)


def test_repeated_rows_and_missing_ids(spark):
    """A row that is there twice is one document; rows without an id come last."""
    text, other = prose(1, 60), prose(2, 60)
    rows = [(1, text), (1, text), (None, text), (2, other), (2, f"{other} more"), (3, None), (4, "")]
    found = repeated_passages.remaining(repeated_passages.mark_repeats(table(spark, rows))).collect()
    removed = sorted((r.doc_id or 99, r.n_removed) for r in found)
    assert removed[:2] == [(1, 0), (1, 0)] and removed[-1] == (99, len(text)) and removed[4:6] == [(3, 0), (4, 0)]
    assert sorted(n for i, n in removed if i == 2) == [0, len(other)]
    assert repeated_passages.remaining(repeated_passages.mark_repeats(table(spark, []))).count() == 0


def test_family_keeps_the_earliest_of_equal_passages():
    dice = np.random.default_rng(3)
    family, seen, later = repeated_passages.Family(), {}, set()
    places = dice.permutation(3000)
    heads = np.array([f"{n:03}".encode() for n in dice.integers(0, 900, 3000)], "S100")
    for n in range(0, 3000, 100):
        later |= set(family.add(heads[n:n + 100], places[n:n + 100]).tolist())
        assert sum(len(a) for a, _ in family.arrays) == len(set(heads[:n + 100].tolist()))
    for head, place in zip(heads.tolist(), places.tolist()):
        seen[head] = min(place, seen.get(head, place))
    assert later == set(places.tolist()) - set(seen.values()) and len(family.arrays) < 8
