"""Benchmark passages against a search of every window in every document."""

from __future__ import annotations

import hashlib
import re

from dealscope.llm import decontamination
from llm.odd_documents import odd_texts, prose, table

ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER))


def expected(texts, items):
    grams = []
    for item, text in items:
        own = words(text)
        grams += [(item, own[k:k + 10]) for k in range(max(1, len(own) - 9))] if own else []
    for doc_id, text in texts:
        own, hit, found = words(text), set(), set()
        places = {}
        for k, word in enumerate(own):
            places.setdefault(word, []).append(k)
        for item, gram in grams:
            for k in places.get(gram[0], []):
                if own[k:k + len(gram)] == gram:
                    hit.update(range(k, k + len(gram)))
                    found.add(item)
        ids = sorted(str(i) for i in found)
        yield doc_id, len(own), len(hit), len(ids), hashlib.sha256(",".join(ids).encode()).hexdigest(), bool(hit)


def cases():
    items = [(n, prose(500 + n, 25)) for n in range(30)] + [(40, "Tiny Item"), (41, "x"), (42, None), (43, "?!"), (44, "Über-größe 中文 ende"), (45, prose(500, 25))]
    texts = odd_texts() + [(300 + n, f"{prose(n, 40)}, {' '.join(prose(500 + n, 25).split()[n % 9:n % 9 + 8 + n % 7])}!\n{prose(n + 1, 30)}") for n in range(30)]
    texts += [(400, "a tiny  ITEM; x tiny item"), (401, "über größe 中文 ende"), (402, "tinyitem"), (403, prose(501, 25)), (404, "tiny"), (405, "item")]
    return texts, items


def test_hits_equal_plain_search(spark):
    texts, items = cases()
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.contamination(table(spark, texts), benchmark).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(expected(texts, items), key=repr)


def test_several_passes_and_clean_rows(spark):
    texts, items = cases()
    benchmark, docs = spark.createDataFrame(items, "item_id long, text string"), table(spark, texts)
    marked = [(i, bad) for i, *_, bad in expected(texts, items)]
    kept = decontamination.drop_contaminated(docs, benchmark, pass_bytes=2000)
    assert kept.columns == docs.columns
    assert sorted(repr(r.doc_id) for r in kept.collect()) == sorted(repr(i) for i, bad in marked if not bad)
    spans = decontamination.find_passages(docs, benchmark, pass_bytes=2000).collect()
    assert sorted((repr(r.doc_id), bool(r.spans)) for r in spans) == sorted((repr(i), bad) for i, bad in marked)
    assert decontamination.contamination(docs, benchmark.limit(0)).where("contaminated").count() == 0
