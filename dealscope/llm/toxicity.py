"""Toxic documents, scored by logistic regression over hashed n-grams.

The model is trained with FTRL-proximal: every weight has its own learning rate,
and an L1 penalty keeps the weight of all but telling features at zero. What is
left is a small table that every task can hold.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.llm.encoding import slices, text_buffers
from dealscope.llm.tables import read_table

# The model is fitted on this many labelled rows at most, dealt over shards that
# learn side by side; everything else covers all rows.
SAMPLE_ROWS = 40_000
SHARD_BYTES = 16_000_000
PASSES = 3
ALPHA, BETA, L1, L2 = 4.0, 1.0, 3.0, 0.01
SLICE_BYTES = 4_000_000
FOLDS = 5
# Bits of a feature that choose its place in the table of rough counts.
_COUNT_BITS = 24

# Bytes of words in lower case; 0 for what separates words.
_WORD_BYTES = np.array([b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 0 for b in range(256)], np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
BIAS = 0  # the feature that every document has


def _powers(base: int, count: int) -> np.ndarray:
    """base ** 0, 1, ... modulo 2 ** 64."""
    out = np.ones(max(count, 1), np.uint64)
    done = 1
    while done < count:
        out[done:2 * done] = out[:min(done, count - done)] * np.uint64(pow(base, done, 1 << 64))
        done *= 2
    return out[:count]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(row, 64-bit hash) of each lower-case word, in order."""
    raw, offsets = text_buffers(texts)
    codes = _WORD_BYTES[raw]
    inside = codes > 0
    edge = np.zeros(len(raw) + 1, bool)
    edge[offsets] = True
    before, after = np.zeros(len(raw), bool), np.zeros(len(raw), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    first = np.flatnonzero(inside & (edge[:-1] | ~before))
    last = np.flatnonzero(inside & (edge[1:] | ~after)) + 1
    # A word's hash is a polynomial of its bytes, taken from running sums.
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * _powers(_BASE, len(raw)), dtype=np.uint64)])
    words = (sums[last] - sums[first]) * _powers(_INVERSE, len(raw) + 1)[first]
    words ^= words >> np.uint64(29)
    return np.searchsorted(offsets, first, "right") - 1, words


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(row, 64-bit feature) for each word, pair of neighbours, and pair with one word between, repeats included."""
    row, words = word_hashes(texts)
    rows, found = [row], [words]
    for gap, salt in ((1, 0xBF58476D1CE4E5B9), (2, 0x94D049BB133111EB)):
        same = row[gap:] == row[:-gap]
        rows.append(row[gap:][same])
        pair = (words[:-gap] * np.uint64(salt) + words[gap:])[same] * np.uint64(salt)
        found.append(pair ^ pair >> np.uint64(31))
    return np.concatenate(rows), np.concatenate(found)


def distinct_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(row, feature), each feature once a row."""
    row, feature = features(texts)
    order = np.lexsort((feature, row))
    row, feature = row[order], feature[order]
    fresh = np.ones(len(row), bool)
    fresh[1:] = (row[1:] != row[:-1]) | (feature[1:] != feature[:-1])
    return row[fresh], feature[fresh]


def train_shard(texts: pa.Array, labels: np.ndarray) -> dict[int, float]:
    """Weights learned from some labelled texts."""
    # Repeats and features that share a place in this table are counted together, so a low
    # count proves a feature rare; only the others are ever held for the whole shard.
    mask, rough = np.uint64((1 << _COUNT_BITS) - 1), np.zeros(1 << _COUNT_BITS, np.int32)
    for part in slices(texts, SLICE_BYTES):
        np.add.at(rough, (features(part)[1] & mask).astype(np.int64), 1)
    rows, found, done = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], 0
    for part in slices(texts, SLICE_BYTES):
        row, feature = distinct_features(part)
        maybe = rough[(feature & mask).astype(np.int64)] > L1
        rows.append(row[maybe] + done)
        found.append(feature[maybe])
        done += len(part)
    del rough
    rows, found = np.concatenate(rows), np.concatenate(found)
    # A gradient is below 1: in one pass, a feature of at most L1 texts keeps weight 0.
    # Such rare features are left out of all passes.
    known, index, count = np.unique(found, return_inverse=True, return_counts=True)
    often = count > L1
    place = np.cumsum(often)  # 0 is the bias
    keep = often[index]
    rows, index = rows[keep], place[index[keep]]
    known = np.concatenate([np.array([BIAS], np.uint64), known[often]])
    z, n, penalty = np.zeros(len(known)), np.zeros(len(known)), np.full(len(known), L1)
    penalty[0] = 0
    bounds = np.searchsorted(rows, np.arange(len(labels) + 1))
    prior = np.log((labels.sum() + 1) / ((1 - labels).sum() + 2))

    def weights(at):
        return np.where(np.abs(z[at]) <= penalty[at], 0,
                        (np.sign(z[at]) * penalty[at] - z[at]) / ((BETA + np.sqrt(n[at])) / ALPHA + L2))

    dice = np.random.default_rng(0)
    for k in np.concatenate([dice.permutation(len(labels)) for _ in range(PASSES)]):
        at = np.concatenate([[0], index[bounds[k]:bounds[k + 1]]])
        now = weights(at)
        gradient = 1 / (1 + np.exp(-np.clip(prior + now.sum(), -30, 30))) - labels[k]
        z[at] += gradient - (np.sqrt(n[at] + gradient ** 2) - np.sqrt(n[at])) / ALPHA * now
        n[at] += gradient ** 2
    final = weights(np.arange(len(known)))
    final[0] += prior
    return {int(k): float(w) for k, w in zip(known, final) if w or k == BIAS}


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> dict[int, float]:
    """Weight of each feature, from the texts of ``docs`` that ``labels`` (doc_id, toxic) marks 0 or 1.

    Uses at most ``sample_rows`` labelled ids, chosen by hash. A document with
    several labels counts as toxic if one says so. Shards learn by themselves
    and their weights are averaged.
    """
    sample = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    # The sample's ids and labels are bounded, so they can go to every task.
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(1, round(size / SHARD_BYTES))
    rows = rows.select("text", F.col("toxic").cast("int").alias("toxic"), F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(shards)).alias("shard"))

    def learn(table: pa.Table) -> pa.Table:
        texts = table.column("text").combine_chunks()
        texts = texts if isinstance(texts, pa.Array) else pa.concat_arrays(texts.chunks)
        found = train_shard(texts, table.column("toxic").to_numpy().astype(float))
        del table, texts
        pa.default_memory_pool().release_unused()
        return pa.table({"feature": pa.array(np.array(list(found), np.uint64).view(np.int64)), "weight": pa.array(list(found.values()), pa.float64())})

    learned = rows.groupBy("shard").applyInArrow(learn, "feature long, weight double") \
        .groupBy("feature").agg(F.sum("weight").alias("weight")).collect()
    total = next((1 for r in learned if r.feature == BIAS), 0)
    if not total:
        return {BIAS: float(np.log(0.5))}
    used = rows.select("shard").distinct().count()
    return {r.feature: r.weight / used for r in learned}


def score_texts(texts: pa.Array, known: np.ndarray, weight: np.ndarray, bias: float) -> np.ndarray:
    """Probability that each text is toxic; ``known`` are the model's features in ascending order."""
    likely = np.zeros(1 << 16, bool)
    likely[(known & np.uint64(65535)).astype(np.int64)] = True
    sums, size = [np.zeros(0)], max(len(known), 1)
    for part in slices(texts, SLICE_BYTES):
        rows, found = features(part)
        maybe = likely[(found & np.uint64(65535)).astype(np.int64)]
        rows, found = rows[maybe], found[maybe]
        at = np.minimum(np.searchsorted(known, found), size - 1)
        hit = known[at] == found if len(found) else np.zeros(0, bool)
        pairs = np.unique(rows[hit] * size + at[hit])
        sums.append(np.bincount(pairs // size, weight[pairs % size], len(part)) if len(pairs) else np.zeros(len(part)))
    return 1 / (1 + np.exp(-np.clip(bias + np.concatenate(sums), -30, 30)))


def _table(model: dict[int, float]) -> tuple[np.ndarray, np.ndarray, float]:
    known = sorted(k % (1 << 64) for k in model if k != BIAS)
    signed = {k % (1 << 64): w for k, w in model.items()}
    return np.array(known, np.uint64), np.array([signed[k] for k in known], float), model[BIAS]


def score(docs: DataFrame, model: dict[int, float]) -> DataFrame:
    """(doc_id, score) for every row of ``docs``: the probability that its text is toxic.

    A text without words, or null, has only the model's constant part.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_table(model))

    def apply(batches):
        for batch in batches:
            value = pa.array(score_texts(batch.column("text"), *shared.value), pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), value], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(apply, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, all columns; ``labels`` teaches the model."""
    shared = docs.sparkSession.sparkContext.broadcast(_table(train(docs, labels)))
    text = docs.columns.index("text")

    def keep(batches):
        for batch in batches:
            yield batch.filter(pa.array(score_texts(batch.column(text), *shared.value) < threshold, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def held_out(column: str = "doc_id"):
    """Whether a row's label is kept from training: one fold of five, by checksum of the id."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % FOLDS == 0


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels outside the held-out fold."""
    docs = read_table(spark, data_dir, "documents")
    model = train(docs, read_table(spark, data_dir, "labels").where(~held_out()))
    return score(docs, model).select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
                                     (F.col("score") >= 0.5).cast("int").alias("predicted"))
