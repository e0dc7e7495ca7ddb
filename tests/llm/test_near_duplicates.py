"""SimHash groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from dealscope.llm import simhash
from llm.odd_documents import odd_texts, prose, table

ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_print(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))
    shingles = [" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints: list[int]) -> list[int]:
    """For each fingerprint, the position of the first one that can be reached."""
    group = list(range(len(prints)))
    for a in range(len(prints)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 4 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return group


def test_groups_equal_all_pairs(spark):
    texts = [(i, t) for i, t in odd_texts() if i is not None] + [(1000 + n, prose(n, 3)) for n in range(40)]
    texts.sort(key=lambda row: row[0])
    prints = [plain_print(t) for _, t in texts]
    expected = sorted((i, f"{p:016x}", texts[g][0]) for (i, _), p, g in zip(texts, prints, plain_components(prints)))
    found = simhash.near_duplicates(table(spark, texts)).collect()
    assert sorted(map(tuple, found)) == expected


def test_every_pair_within_four_bits_shares_a_key():
    dice = random.Random(1)
    for _ in range(3000):
        a = dice.getrandbits(64)
        b = a
        for bit in dice.sample(range(64), dice.randrange(5)):
            b ^= 1 << bit
        row, keys = simhash.match_keys(np.array([a, b], np.uint64))
        assert set(keys[row == 0]) & set(keys[row == 1])


def test_chain_of_fingerprints_is_one_group(spark):
    from dealscope.llm.matching import connect
    from pyspark.sql import functions as F

    # Each number is linked to the next only, though all share one key.
    keyed = spark.range(60).select(F.lit(7).alias("key"), F.col("id").alias("node"))
    found = connect(keyed, lambda pairs: pairs.where(F.abs(F.col("a") - F.col("b")) <= 1)).collect()
    assert {r.node: r.component for r in found} == {n: 0 for n in range(1, 60)}


def test_one_document_of_each_group_stays(spark):
    docs = table(spark, odd_texts())
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    groups = {r.component_id for r in simhash.near_duplicates(docs).collect() if r.doc_id is not None}
    assert {r.doc_id for r in kept.collect()} - {None} == groups
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
