"""Token counts, token files and packing against the tokenizers library itself."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dealscope.llm import packing, token_counts, token_files
from dealscope.llm.encoding import ChunkEncoder
from dealscope.session import new_run_dir
from llm.odd_documents import odd_texts, table

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]


def path_of(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=FILES)
def pair(request):
    return Tokenizer.from_file(path_of(request.param)), ChunkEncoder(path_of(request.param), max_chunks=500)


PIECES = ["a", "Word", "don't", "'s", "12", " ", "  ", "\n", "\t", "\r\n", ".", ",", "?!", "é", "e\u0301", "中", "🙂", "\u00a0", "\u0085", "\u2003", "\u3000", "_", "-",
          "<|endoftext|>", "<|startoftext|>", "<|", "İ", "ß", "\x00", "\u200d", "the", "http://x.y/z"]


@settings(max_examples=400, deadline=None)
@given(texts=st.lists(st.lists(st.sampled_from(PIECES), max_size=30).map("".join) | st.text(max_size=20), max_size=4))
def test_chunks_give_the_library_ids(pair, texts):
    plain, encoder = pair
    found = [ids[a:b].tolist() for ids, offsets in encoder.encode(pa.array(texts, pa.string())) for a, b in zip(offsets, offsets[1:])]
    assert found == [plain.encode(t, add_special_tokens=False).ids for t in texts]


def expected_ids(name: str, texts) -> list[tuple[int | None, list[int]]]:
    plain = Tokenizer.from_file(path_of(name))
    return [(i, plain.encode(t or "", add_special_tokens=False).ids) for i, t in texts]


def test_counts_and_cache(spark):
    texts, cache = odd_texts(), new_run_dir(spark, "counts")
    expected = sorted(((i, len((t or "").encode()), len(ids)) for (i, t), (_, ids) in zip(texts, expected_ids(FILES[0], texts))), key=repr)
    for _ in range(2):
        found = token_counts.count_tokens(table(spark, texts), path_of(FILES[0]), cache).collect()
        assert sorted(map(tuple, found), key=repr) == expected
        # The second call finds every text in the cache and appends nothing.
        assert spark.read.parquet(cache).count() == len({t or "" for _, t in texts})


def test_files_round_trip(spark):
    texts, path = odd_texts(), new_run_dir(spark, "files")
    token_files.write_tokens(table(spark, texts), path_of(FILES[0]), path, block_tokens=20_000)
    rows = sorted(token_files.read_tokens(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted((i for i, _ in texts), key=lambda i: -1 if i is None else i)
    start = 0
    for row in rows:
        assert row.start == start
        start += len(row.ids) // 4
    found = sorted((repr(r.doc_id), np.frombuffer(r.ids, "<u4").tolist()) for r in rows)
    assert found == sorted((repr(i), [*ids, 0]) for i, ids in expected_ids(FILES[0], texts))
    empty = new_run_dir(spark, "files")
    token_files.write_tokens(table(spark, []), path_of(FILES[0]), empty)
    assert token_files.read_tokens(spark, empty).count() == 0


def test_grammar_expands_any_range():
    dice = random.Random(3)
    phrase = [dice.randrange(50_000) for _ in range(40)]
    ids = np.array([x for _ in range(200) for x in (phrase if dice.random() < 0.8 else [7, 7, 7, 7, dice.randrange(9)])], np.uint32)
    packed = token_files.compress(ids)
    assert len(packed[3]) + 2 * len(packed[1]) < len(ids) / 5
    for _ in range(300):
        a, b = sorted(dice.randrange(len(ids) + 1) for _ in range(2))
        assert token_files.expand(*packed, a, b).tolist() == ids[a:b].tolist()


def test_packing_places_every_token_once(spark):
    texts = odd_texts()
    pieces, places = packing.pack(table(spark, texts), path_of(FILES[1]))
    rows = pieces.join(places, ["row", "piece"]).collect()
    sequences, documents = defaultdict(list), defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        documents[r.doc_id, r.row].append((r.piece, r.start, r.ids))
    for parts in sequences.values():
        ends = 0
        for offset, length in sorted(parts):
            assert offset == ends
            ends += length
        assert ends <= 2048
    found = []
    for (doc_id, _), parts in documents.items():
        parts.sort()
        assert [p for p, _, _ in parts] == list(range(len(parts)))
        assert [s for _, s, _ in parts] == [2048 * p for p, _, _ in parts]
        found.append((repr(doc_id), np.frombuffer(b"".join(ids for *_, ids in parts), "<u4").tolist()))
    assert sorted(found) == sorted((repr(i), [*ids, 0]) for i, ids in expected_ids(FILES[1], texts))
    # No more than the least possible number of sequences, and a few.
    assert len(sequences) <= -(-sum(r.length for r in rows) // 2048) + 1


def test_packed_checksums(spark):
    rows = packing.packed_checksums(table(spark, [(1, "one text"), (2, None)])).collect()
    ids = dict(expected_ids(FILES[1], [(1, "one text"), (2, None)]))
    assert {r.doc_id: r.ids_crc32 for r in rows} == {i: zlib.crc32(np.array([*x, 0], "<u4").tobytes()) for i, x in ids.items()}
    assert packing.packed_checksums(table(spark, [])).count() == 0


def test_crossover_keeps_every_piece_once():
    lengths = np.random.default_rng(5).integers(1, 900, 300)
    first = packing.best_fit([], list(range(300)), lengths, 2048)
    second = packing.best_fit([[k] for k in range(20)], list(range(20, 300)), lengths, 2048)
    child = packing.crossover(first, second, lengths, 2048, np.random.default_rng(1))
    assert sorted(i for b in child for i in b) == list(range(300))
    assert max(lengths[b].sum() for b in child) <= 2048
