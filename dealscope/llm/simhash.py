"""Near-duplicate documents by SimHash fingerprints, matched through Golay codes.

A fingerprint has 64 bits, one for each bit that more than half of a document's
shingle hashes have set. Documents are linked when at most four bits differ.

To find such pairs without comparing all, a fingerprint is read as two segments
of 23 bits, A and B, and one of 18 bits, C. The perfect binary Golay code
assigns each 23-bit word to codewords: if the nearest lies within two bits,
only to that one, else to all six within four bits. Two words that differ in at
most two bits then share a codeword. With at most four differing bits in all:

* if C agrees, A or B differs in at most two bits: C with a codeword of A or B;
* if A agrees, B differs in at most two bits, or in three and C in one: A with a
  codeword of B, or with one half of C; likewise if B agrees;
* otherwise A and B differ in at most two bits each and C in at most two, so one
  of its three parts agrees: codewords of A and B with that part.

Each fingerprint gets about a hundred such keys of 30 bits or more, and every
pair to be linked shares one.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.llm.encoding import slices
from dealscope.llm.matching import connect
from dealscope.llm.tables import read_table, written

SHINGLE_WORDS = 4
# The keys below find every pair up to this distance, so it is their limit too.
MAX_BITS = 4
HASH_SEED = 42

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

# The Golay code's generator x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101
_SEGMENT = (1 << 23) - 1


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles, as an unsigned integer; 0 if it has no words.

    Words are split at ASCII white space and A-Z are lower-cased. A text with
    fewer words than a shingle is one shingle.
    """
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    line = b" ".join(words)
    begins = np.concatenate([[0], np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)])
    size = min(shingle_words, len(words))
    total, count = np.zeros(64, np.int64), len(words) - size + 1
    spans = list(zip(begins[:count].tolist(), (begins[size:] - 1).tolist()))
    for at in range(0, count, 65_536):
        hashes = np.array([xxhash.xxh64_intdigest(line[a:b], HASH_SEED) for a, b in spans[at:at + 65_536]], "<u8")
        total += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * total > count, bitorder="little").view("<u8")[0])


def _remainder(words: np.ndarray) -> np.ndarray:
    """Of 23-bit polynomials divided by the generator."""
    rest = words.copy()
    for bit in range(22, 10, -1):
        rest ^= np.where(rest >> bit & 1, GENERATOR << (bit - 11), 0)
    return rest


def _nearby_errors() -> np.ndarray:
    """For each remainder, the six error patterns that lead to nearby codewords (one repeated if it is near)."""
    table = np.full((2048, 6), -1, np.int64)
    for weight in range(5):
        errors = np.array([sum(1 << b for b in bits) for bits in combinations(range(23), weight)], np.int64)
        for rest, error in zip(_remainder(errors).tolist(), errors.tolist()):
            row = table[rest]
            if weight < 3:
                row[:] = error
            else:
                row[np.argmax(row == -1)] = error
    return table


_ERRORS = _nearby_errors()


def codewords(segments: np.ndarray) -> np.ndarray:
    """The 12-bit indices of the codewords near each 23-bit segment, six a row, some of them repeated."""
    return (segments[:, None] ^ _ERRORS[_remainder(segments)]) >> 11


def match_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(position of the fingerprint, key) for all keys of some unsigned fingerprints."""
    bits = prints.astype(np.uint64)
    a, b, c = ((bits >> np.uint64(s) & np.uint64(m)).astype(np.int64) for s, m in ((0, _SEGMENT), (23, _SEGMENT), (46, (1 << 18) - 1)))
    near_a, near_b = codewords(a), codewords(b)
    both = (near_a[:, :, None] << 12 | near_b[:, None, :]).reshape(len(bits), 36)
    kinds = [c[:, None] << 12 | near_a, c[:, None] << 12 | near_b, a[:, None] << 12 | near_b, b[:, None] << 12 | near_a]
    kinds += [x[:, None] << 9 | (c >> s & 511)[:, None] for x in (a, b) for s in (0, 9)]
    kinds += [both << 6 | (c >> s & 63)[:, None] for s in (0, 6, 12)]
    keys = np.concatenate([kind << 4 | k for k, kind in enumerate(kinds)], axis=1)
    keys.sort(axis=1)
    fresh = np.ones(keys.shape, bool)
    fresh[:, 1:] = keys[:, 1:] != keys[:, :-1]
    return np.nonzero(fresh)[0], keys[fresh]


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, print) for every row of ``docs``; print is the fingerprint as a signed 64-bit number."""
    def compute(batches):
        for batch in batches:
            found = np.array([fingerprint(text, shingle_words) for part in slices(batch.column("text")) for text in part.to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "print"])

    return docs.select("doc_id", "text").mapInArrow(compute, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, print long")


def _spread(batches):
    """(key, node) for all keys of the fingerprints in ``batches``."""
    for batch in batches:
        values = batch.column(0).to_numpy()
        for at in range(0, len(values), 2048):
            some = values[at:at + 2048]
            rows, keys = match_keys(some.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(some[rows])], ["key", "node"])


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    component_id is the smallest doc_id that can be reached over documents whose
    fingerprints differ in at most ``max_bits`` bits, the document's own
    included; rows without an id take part but give no component their name.
    Null and empty texts have fingerprint 0, which is linked like any other.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be from 0 to {MAX_BITS}")
    found = written(fingerprints(docs, shingle_words), "simhash_prints")
    distinct = found.groupBy("print").agg(F.min("doc_id").alias("least_id"))
    linked = connect(distinct.select("print").mapInArrow(_spread, "key long, node long"),
                     lambda pairs: pairs.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
    groups = distinct.join(linked.withColumnRenamed("node", "print"), "print", "left") \
        .withColumn("component", F.coalesce("component", "print"))
    names = groups.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = groups.join(names, "component").select("print", "component_id")
    return found.join(named, "print").select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint and its group of near copies."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with the document of the smallest doc_id from each group of near copies, all columns.

    Rows that share an id stay or go together, and rows without an id stay.
    """
    found = near_duplicates(docs, shingle_words, max_bits).groupBy("doc_id").agg(F.max(F.col("doc_id") == F.col("component_id")).alias("stays"))
    return docs.join(found.where("not stays").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)
