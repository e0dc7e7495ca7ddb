"""Exact deduplication against a dictionary of texts."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from dealscope.llm import exact_dedup
from llm.odd_documents import odd_texts, table


def test_groups_equal_dictionary(spark):
    texts = odd_texts()
    groups = defaultdict(list)
    for i, t in texts:
        groups[t or ""].append(i)
    expected = []
    for i, t in texts:
        keep = max((x for x in groups[t or ""] if x is not None), default=None)
        expected.append((i, keep, len(groups[t or ""]), i == keep, hashlib.sha256((t or "").encode()).hexdigest()))
    found = exact_dedup.duplicate_groups(table(spark, texts)).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)


def test_fold_spills_and_keeps_every_text():
    records = [(f"text {n % 700}" * 5, n, 1, 1) for n in range(2100)]
    found = list(exact_dedup.fold(iter(records), max_bytes=5_000))
    assert len(found) == 700
    assert {(text, keep, rows) for text, keep, _, rows in found} == {(f"text {n}" * 5, 1400 + n, 3) for n in range(700)}


def test_one_row_of_each_text_stays(spark):
    texts = odd_texts()
    kept = exact_dedup.drop_duplicates(table(spark, texts))
    assert kept.columns == table(spark, []).columns
    assert sorted(r.text or "" for r in kept.collect()) == sorted({t or "" for _, t in texts})
    assert exact_dedup.drop_duplicates(table(spark, [])).count() == 0
