"""Exact removal of long passages that occur earlier in the corpus, with suffix arrays.

A passage is any run of PASSAGE bytes inside one text; every start of one is a
suffix of which its first PASSAGE bytes count. Suffixes that can be equal are
brought to the same task: each carries the least hash of the short runs of bytes
inside its passage, which equal passages have in common, and neighbours with the
same key travel as one piece of text.

Where they meet, they are indexed by a family of suffix arrays. A new batch of
suffixes is sorted, scanned against every array of the family for equal passages,
of which only the earliest stays indexed, and then added to the family; arrays of
similar size are merged, so each suffix is merged a logarithmic number of times.

Texts are first searched by themselves where they are read, so that a passage with
many copies travels once for each slice of texts. Keys that very many texts share
although they go on differently, as at the edges of a common passage, are replaced
by the hash of the whole passage.
"""

from __future__ import annotations

import hashlib
import pickle

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.llm.encoding import slices, text_buffers
from dealscope.llm.tables import read_table, written

PASSAGE, GRAM = 100, 32
# Bytes of text that are searched by themselves, and that a task indexes together.
SLICE_BYTES, TASK_BYTES = 8_000_000, 16_000_000
# Groups of keys for each task; several even out how Spark deals groups to tasks.
GROUPS = 4
# Suffixes in a new suffix array, and about the most in a family; whole keys stay together.
BATCH, FAMILY = 100_000, 400_000
# A key is common if it counts for this share of all pieces and for so many of them;
# in a slice of texts, it is counted from LOCAL pieces on. At most 1 / SHARE keys are common.
SHARE, COMMON, LOCAL = 1e-5, 2000, 16

# Digests tell documents with the same id apart; 32 bits are enough for that and travel with every piece.
_DIGEST = (1 << 32) - 1
_BASE, _MIX = 0x9E3779B97F4A7C15, np.uint64(0xBF58476D1CE4E5B9)
# Texts are hashed in steps; the lower bits of a mark tell places within a step apart.
_STEP, _PLACE_BITS = 1 << 19, np.uint64(20)


def gram_hashes(raw: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of each run of ``length`` bytes, by its start."""
    size, hashes, done, found = 1, raw.astype(np.uint64) + np.uint64(1), 0, None
    while True:
        if length & size:
            # Runs already hashed come first, then ``size`` further bytes.
            found = hashes if found is None else found[:len(raw) - done - size + 1] * np.uint64(pow(_BASE, size, 2**64)) + hashes[done:]
            done += size
        if done == length:
            break
        hashes = hashes[:-size] * np.uint64(pow(_BASE, size, 2**64)) + hashes[size:]
        size *= 2
    found = (found ^ (found >> np.uint64(31))) * _MIX
    return found ^ (found >> np.uint64(29))


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:len(values) - (width - size)], values[width - size:]) if size < width else values


def _placed(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(hashes), dtype=np.uint64)


def suffix_marks(raw: np.ndarray, common: np.ndarray) -> np.ndarray:
    """The mark of the passage at each start: its key and, in the last bits, the place that the key comes from.

    The key is the least hash of a short run of bytes inside the passage, or the
    hash of the whole passage if that is one of the sorted keys in ``common``.
    """
    marks = np.zeros(max(0, len(raw) - PASSAGE + 1), np.uint64)
    for at in range(0, len(marks), _STEP):
        some = raw[at:at + _STEP + PASSAGE - 1]
        found = _least(_placed(gram_hashes(some, GRAM)), PASSAGE - GRAM + 1)
        if len(common):
            keys = found >> _PLACE_BITS
            often = common[np.minimum(np.searchsorted(common, keys), len(common) - 1)] == keys
            if often.any():
                found[often] = _placed(gram_hashes(some, PASSAGE))[often]
        marks[at:at + len(found)] = found
    return marks


class Family:
    """Suffix arrays of growing size over passages that are all different, each with its earliest place."""

    def __init__(self):
        self.arrays: list[tuple[np.ndarray, np.ndarray]] = []  # sorted passages, their places

    def add(self, heads: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Index the suffixes with these first bytes; returns the places that have an earlier copy."""
        order = np.lexsort((places, heads))
        heads, places = heads[order], places[order]
        first = np.append(True, heads[1:] != heads[:-1])
        earliest = np.repeat(places[first], np.diff(np.append(np.flatnonzero(first), len(places))))
        later = [places[places != earliest]]
        heads, places = heads[first], places[first]
        for known, at in self.arrays:
            near = np.minimum(np.searchsorted(known, heads), len(known) - 1)
            same = known[near] == heads
            near, both = near[same], places[same]
            later.append(np.maximum(at[near], both)[at[near] != both])
            at[near] = np.minimum(at[near], both)
            heads, places = heads[~same], places[~same]
        if len(heads):
            self.arrays.append((heads, places))
        while len(self.arrays) > 1 and len(self.arrays[-2][0]) < 2 * len(self.arrays[-1][0]):
            (a, a_at), (b, b_at) = self.arrays[-2:]
            into = np.searchsorted(a, b)
            self.arrays[-2:] = [(np.insert(a, into, b), np.insert(a_at, into, b_at))]
        return np.concatenate(later)


def _spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each of the counts, one after another."""
    ends = np.cumsum(counts)
    return np.repeat(starts - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)


def _heads(raw: np.ndarray, *starts: np.ndarray) -> np.ndarray:
    """The passages at the starts as comparable values; several starts are joined into one value."""
    views = np.lib.stride_tricks.sliding_window_view(raw, PASSAGE)
    return np.concatenate([views[at] for at in starts], 1).view(f"S{PASSAGE * len(starts)}").ravel()


def later_copies(raw: np.ndarray, starts: np.ndarray, counts: np.ndarray, keys: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The places of all passages of the pieces that also occur at a smaller place.

    Piece n has the ``counts[n]`` passages from ``raw[starts[n]]`` on, with places from ``places[n]`` on.
    """
    found = [np.zeros(0, np.int64)]
    # The first and the last passage of a piece hold all its bytes. Pieces that agree in both match as a whole.
    for size in np.unique(counts[counts <= PASSAGE]):
        some, family = np.flatnonzero(counts == size), Family()
        later = [family.add(_heads(raw, starts[at], starts[at] + size - 1), places[at]) for at in np.split(some, range(BATCH, len(some), BATCH))]
        gone = some[np.isin(places[some], np.concatenate(later))]
        found.append((places[gone][:, None] + np.arange(size)).ravel())
        counts = counts.copy()
        counts[gone] = 0
    left = np.flatnonzero(counts)
    left = left[_repeated(keys[left])]
    left = left[np.argsort(keys[left], kind="stable")]
    starts, counts, keys, places = starts[left], counts[left], keys[left], places[left]
    total, first = np.cumsum(counts), 0
    while first < len(keys):
        # As many keys as a family holds, but at least one.
        last = int(np.searchsorted(total, total[first] - counts[first] + FAMILY, "right"))
        if last < len(keys):
            last = max(int(np.searchsorted(keys, keys[last])), int(np.searchsorted(keys, keys[first], "right")))
        at, place, family = _spread(starts[first:last], counts[first:last]), _spread(places[first:last], counts[first:last]), Family()
        found += [family.add(_heads(raw, at[n:n + BATCH]), place[n:n + BATCH]) for n in range(0, len(at), BATCH)]
        first = last
    return np.unique(np.concatenate(found))


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs more than once."""
    _, same, often = np.unique(keys, return_inverse=True, return_counts=True)
    return often[same] > 1


def _pieces(marks: np.ndarray, usable: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, count, key) of each run of usable suffixes with the same mark."""
    change = np.flatnonzero((marks[1:] != marks[:-1]) | (usable[1:] != usable[:-1])) + 1
    starts = np.concatenate([np.zeros(min(1, len(marks)), np.int64), change])
    counts = np.diff(np.append(starts, len(marks)))
    starts, counts = starts[usable[starts]], counts[usable[starts]]
    return starts, counts, marks[starts] >> _PLACE_BITS


def _suffixes(texts: pa.Array, common: np.ndarray):
    """(bytes, offsets, marks, which starts have a whole passage inside their text)."""
    raw, offsets = text_buffers(texts)
    marks = suffix_marks(raw, common)
    ends = np.minimum(offsets[1:], len(marks))
    begins = np.minimum(np.maximum(offsets[1:] - PASSAGE + 1, offsets[:-1]), len(marks))
    cover = np.zeros(len(marks) + 1, np.int32)
    np.add.at(cover, begins, 1)
    np.add.at(cover, ends, -1)
    return raw, offsets, marks, np.cumsum(cover)[:-1] == 0


def _documents(ids: np.ndarray, digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(the distinct documents in their order as rows (id, digest), number of each row's document)."""
    order = np.lexsort((digests, ids))
    pairs = np.stack([ids[order], digests[order]], 1)
    new = np.append(True, (pairs[1:] != pairs[:-1]).any(1))[:len(pairs)]
    number = np.zeros(len(ids), np.int64)
    number[order] = np.cumsum(new) - 1
    return pairs[new], number


SPANS = "id long, digest long, first int, last int"


def _spans(places: np.ndarray, documents: np.ndarray) -> pa.RecordBatch:
    """The bytes that passages at these sorted places cover, a row for each run of places."""
    first = np.append(True, np.diff(places) != 1)[:len(places)]
    ends = places[np.append(first[1:], True)[:len(places)]]
    begins = places[first]
    owner = documents[begins >> 32]
    columns = [pa.array(owner[:, 0]), pa.array(owner[:, 1]), pa.array((begins & 0xFFFFFFFF).astype(np.int32)), pa.array(((ends & 0xFFFFFFFF) + PASSAGE).astype(np.int32))]
    return pa.RecordBatch.from_arrays(columns, ["id", "digest", "first", "last"])


def _common_keys(docs: DataFrame) -> tuple[np.ndarray, int]:
    """(sorted keys that very many pieces share, bytes of all texts)."""
    def count(batches):
        none = np.zeros(0, np.uint64)
        for batch in batches:
            for texts in slices(batch["text"], SLICE_BYTES):
                raw, _, marks, usable = _suffixes(texts, none)
                found, often = np.unique(_pieces(marks, usable)[2], return_counts=True)
                total = int(often.sum())
                found, often = found[often >= LOCAL], often[often >= LOCAL]
                # The row without a key has the sums of the slice.
                yield pa.RecordBatch.from_arrays([pa.array([None, *found.view(np.int64).tolist()], pa.int64()), pa.array([total, *often.tolist()], pa.int64()),
                                                  pa.array([len(raw)] + [0] * len(found), pa.int64())], ["key", "pieces", "bytes"])

    counts = written(docs.select("text").mapInArrow(count, "key long, pieces long, bytes long").groupBy("key").agg(F.sum("pieces").alias("pieces"), F.sum("bytes").alias("bytes")), "passage_keys")
    total = counts.where("key is null").first()
    if total is None:
        return np.zeros(0, np.uint64), 0
    common = counts.where(F.col("key").isNotNull() & (F.col("pieces") >= max(COMMON, total.pieces * SHARE))).select("key").collect()
    return np.sort(np.array([r.key for r in common], np.int64).view(np.uint64)), total.bytes


# A piece inside a document: its key, first passage and number of passages.
PIECE = np.dtype([("key", "u8"), ("at", "i4"), ("count", "u1")])


def _by_group(group: np.ndarray) -> list[np.ndarray]:
    """The positions that belong to each group, for groups that have any."""
    order = np.argsort(group, kind="stable")
    return np.split(order, np.flatnonzero(np.diff(group[order])) + 1) if len(group) else []


def _rows(names: list[str], kinds: list, rows: list[tuple], most: int = 64):
    for n in range(0, len(rows), most):
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows[n:n + most]), kinds)], names)


def _pieces_of(documents: np.ndarray, about: np.ndarray, at: np.ndarray, counts: np.ndarray, keys: np.ndarray):
    """A row (id, digest, packed PIECE records) for each document that pieces are about."""
    if len(about):
        order = np.argsort(about, kind="stable")
        pieces = np.empty(len(order), PIECE)
        pieces["key"], pieces["at"], pieces["count"] = keys[order], at[order], counts[order]
        owner, first = np.unique(about[order], return_index=True)
        ends = np.append(first, len(order)).astype(np.int32) * np.int32(PIECE.itemsize)
        own = pa.Array.from_buffers(pa.binary(), len(owner), [None, pa.py_buffer(ends), pa.py_buffer(pieces.tobytes())])
        yield pa.RecordBatch.from_arrays([pa.array(documents[owner, 0]), pa.array(documents[owner, 1]), own], ["id", "digest", "pieces"])


def shared_pieces(docs: DataFrame, common: np.ndarray, groups: int) -> DataFrame:
    """(id, digest, pieces): the pieces of each document whose key occurs elsewhere too, as packed PIECE records."""
    def search(batches):
        """Pieces with a key that the slice has once, packed by the group that counts it, and those with repeated keys, known to be shared."""
        pack = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            done = 0
            for texts in slices(batch["text"], SLICE_BYTES):
                rows = slice(done, done := done + len(texts))
                documents = np.stack([batch["id"].to_numpy()[rows], batch["digest"].to_numpy()[rows]], 1)
                _, offsets, marks, usable = _suffixes(texts, common)
                starts, counts, keys = _pieces(marks, usable)
                owner = np.searchsorted(offsets, starts, "right") - 1
                again = _repeated(keys)
                # Repeated keys are counted once for the slice; their pieces stay together.
                group = np.where(again, np.uint64(groups), keys % np.uint64(groups))
                twice = np.unique(keys[again])
                packed = [(int(twice[some[0]] % np.uint64(groups)), None, twice[some].tobytes()) for some in _by_group(twice % np.uint64(groups))]
                for some in _by_group(group):
                    held, about = np.unique(owner[some], return_inverse=True)
                    columns = about.astype(np.int32), (starts[some] - offsets[owner[some]]).astype(np.int32), counts[some].astype(np.uint8)
                    packed.append((int(keys[some[0]] % np.uint64(groups)), bool(again[some[0]]), pack.compress(pickle.dumps((documents[held], *columns, keys[some])))))
                yield from _rows(["key_group", "known", "piece"], [pa.int64(), pa.bool_(), pa.binary()], packed)

    def count(batches):
        unpack, seen, held = zstandard.ZstdDecompressor(), [], []
        for batch in batches:
            for known, piece in zip(batch["known"].to_pylist(), batch["piece"].to_pylist()):
                if known is None:
                    seen.append(np.frombuffer(piece, np.uint64))
                    continue
                documents, about, at, counts, keys = pickle.loads(unpack.decompress(piece))
                if known:
                    yield from _pieces_of(documents, about, at, counts, keys)
                else:
                    held.append((documents, about, at, counts, keys))
        if held:
            # A slice has each of these keys once, so a repeated one is in several slices.
            shared = np.split(_repeated(np.concatenate([x[-1] for x in held] + seen))[:sum(len(x[-1]) for x in held)], np.cumsum([len(x[-1]) for x in held])[:-1])
            for (documents, *columns), keep in zip(held, shared):
                yield from _pieces_of(documents, *(x[keep] for x in columns))

    return docs.mapInArrow(search, "key_group long, known boolean, piece binary").repartition(-(-groups // GROUPS), "key_group") \
        .mapInArrow(count, "id long, digest long, pieces binary")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(id, digest, first, last): bytes of ``docs`` (doc_id, text, id, digest) covered by passages that occur earlier.

    Spans of a document may overlap. Documents are ordered by id, then digest;
    rows that agree in both are one document.
    """
    common, size = _common_keys(docs)
    groups = max(1, -(-size * GROUPS // TASK_BYTES))
    pieces = shared_pieces(docs.select("id", "digest", "text"), common, groups).groupBy("id", "digest").agg(F.collect_list("pieces").alias("pieces"))

    def search(batches):
        """Spans found within a slice, and the pieces that are left, packed by the group that indexes them."""
        pack = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            done = 0
            for texts in slices(batch["text"], SLICE_BYTES):
                rows = slice(done, done := done + len(texts))
                raw, offsets = text_buffers(texts)
                documents, number = _documents(batch["id"].to_numpy()[rows], batch["digest"].to_numpy()[rows])
                lists = batch["pieces"].slice(rows.start, len(texts)).to_pylist()
                sizes = [sum(map(len, x or ())) // PIECE.itemsize for x in lists]
                owner = np.repeat(np.arange(len(texts)), sizes)
                own = np.frombuffer(b"".join(y for x in lists for y in x or ()), PIECE)
                starts, counts, again = offsets[owner] + own["at"], own["count"].astype(np.int64), _repeated(own["key"])
                later = later_copies(raw, starts[again], counts[again], own["key"][again], (number[owner[again]] << 32) + own["at"][again])
                row_of = np.zeros(len(documents), np.int64)
                row_of[number] = np.arange(len(number))
                # Which piece each passage belongs to; 0 if no other slice can have it.
                part = np.zeros(len(raw), np.int32)
                part[_spread(starts, counts)] = np.repeat(np.arange(1, len(own) + 1), counts)
                part[offsets[row_of[later >> 32]] + (later & 0xFFFFFFFF)] = 0
                starts, counts, _ = _pieces(part.astype(np.uint64), part > 0)
                keys = own["key"][part[starts] - 1]
                owner, text = np.searchsorted(offsets, starts, "right") - 1, raw.tobytes()
                packed = [(int(later[0]) % groups if len(later) else 0, None, pickle.dumps((later, documents)))]
                for some in _by_group(keys % np.uint64(groups)):
                    held, about = np.unique(number[owner[some]], return_inverse=True)
                    body = b"".join([text[a:b] for a, b in zip(starts[some].tolist(), (starts[some] + counts[some] + PASSAGE - 1).tolist())])
                    packed.append((int(keys[some[0]] % np.uint64(groups)), keys[some].tobytes(), pack.compress(pickle.dumps(
                        (documents[held], about.astype(np.int32), (starts[some] - offsets[owner[some]]).astype(np.int32), counts[some].astype(np.int32), body)))))
                yield from _rows(["key_group", "keys", "piece"], [pa.int64(), pa.binary(), pa.binary()], packed)

    def index(batches):
        """Spans of the pieces that meet in a task."""
        held = []
        for batch in batches:
            for keys, piece in zip(batch["keys"].to_pylist(), batch["piece"].to_pylist()):
                if keys is None:
                    yield _spans(*pickle.loads(piece))
                else:
                    held.append((np.frombuffer(keys, np.uint64), piece))
        if len(held) < 2:
            return
        unpack, found, bodies, size = zstandard.ZstdDecompressor(), [], [], 0
        for (keys, piece), shared in zip(held, np.split(_repeated(np.concatenate([x for x, _ in held])), np.cumsum([len(x) for x, _ in held])[:-1])):
            if shared.any():
                documents, about, at, counts, body = pickle.loads(unpack.decompress(piece))
                ends = np.cumsum(counts.astype(np.int64) + PASSAGE - 1)
                begins = ends - counts - PASSAGE + 1
                bodies += [body[a:b] for a, b in zip(begins[shared].tolist(), ends[shared].tolist())]
                lengths = (ends - begins)[shared]
                found.append((size + np.cumsum(lengths) - lengths, counts[shared].astype(np.int64), keys[shared], documents[about[shared]], at[shared]))
                size += int(lengths.sum())
        if found:
            starts, counts, keys, owner, at = (np.concatenate(x) for x in zip(*found))
            documents, number = _documents(owner[:, 0], owner[:, 1])
            yield _spans(later_copies(np.frombuffer(b"".join(bodies), np.uint8), starts, counts, keys, (number << 32) + at), documents)

    return docs.join(pieces, ["id", "digest"], "left").mapInArrow(search, "key_group long, keys binary, piece binary") \
        .repartition(-(-groups // GROUPS), "key_group").mapInArrow(index, SPANS)


def mark_repeats(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as (doc_id, text, spans): the bytes of each text that an earlier passage covers.

    spans is null or a list of (first, last) byte positions, last excluded, which
    may overlap. Texts are taken as UTF-8; null counts as empty. Passages never
    cross documents. Earlier means in a document with a smaller id, or further
    ahead in the same one. Rows without an id come last, rows that share an id
    follow the digest of their text, and rows that also share the text are one
    document and get the same spans.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.select("*", F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("id"), F.xxhash64("text").bitwiseAND(_DIGEST).alias("digest"))
    spans = repeated_spans(docs).groupBy("id", "digest").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    return docs.join(spans, ["id", "digest"], "left").select("doc_id", "text", "spans")


RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"


def remaining(marked: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256) of marked texts without their repeated bytes."""
    def cut(batches):
        for batch in batches:
            raw, offsets = text_buffers(batch["text"])
            spans = batch["spans"]
            edges = spans.offsets.to_numpy() - (spans.offsets[0].as_py() if len(spans) else 0)
            first, last = (x.to_numpy(zero_copy_only=False) for x in spans.flatten().flatten()) if len(spans) else ([], [])
            rows = []
            for n, size in enumerate(np.diff(offsets).tolist()):
                own, text = slice(edges[n], edges[n + 1]), raw[offsets[n]:offsets[n + 1]]
                removed = runs = 0
                if own.start < own.stop:
                    cover = np.bincount(first[own], minlength=size + 1) - np.bincount(last[own], minlength=size + 1)
                    gone = np.cumsum(cover)[:-1] > 0
                    removed, runs = int(gone.sum()), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                    text = text[~gone]
                rows.append((size, removed, runs, hashlib.sha256(text).hexdigest()))
            columns = [pa.array(c, k) for c, k in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.string()))] if rows else []
            if rows:
                yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return marked.mapInArrow(cut, RESULT)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier passages, and the digest of what remains."""
    return remaining(mark_repeats(read_table(spark, data_dir, "documents")))
