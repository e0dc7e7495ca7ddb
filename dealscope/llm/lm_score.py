"""Document scores from a masked language model, trained on the documents themselves.

A small network predicts each word from the two words on either side. The most
frequent words have a number of their own; all others share numbers by hash. The
network has an embedding per position and number, a hidden layer, and a softmax
over all numbers. The probability of a word is that of its number times the
word's share of all words with that number, which is counted over the documents
and kept for every word that occurs more than once. Every partition trains on its own documents, with a share of
positions masked in each round and every position in one of them, and the
weights are averaged after each round. A document's
score is the sum over all its words of the log-probability given both sides.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.llm.encoding import slices
from dealscope.llm.tables import read_table, written
from dealscope.llm.toxicity import word_hashes

OWN_NUMBERS, SHARED_NUMBERS = 192, 63
NUMBERS = OWN_NUMBERS + SHARED_NUMBERS + 1  # the last one stands for a place outside the text
SIDE = 2
HIDDEN = 16
ROUNDS, RATE, BATCH = 2, 1.0, 128
SCORE_BATCH = 128
SLICE_BYTES = 2_000_000

LARGEST_POWER = 80  # exponentials up to here fit a 32-bit float, sums included

Weights = tuple[np.ndarray, np.ndarray]  # embeddings, a row for each side place and number; output layer, its last row the bias


class Vocabulary(NamedTuple):
    """What is known of single words, which are given by their hashes."""

    own: np.ndarray  # the words with a number of their own, ascending
    words: np.ndarray  # all words that occur more than once, ascending
    log_share: np.ndarray  # of each of them among the words with its number
    log_rest: np.ndarray  # of any other word, by shared number

    def log_shares(self, words: np.ndarray, number: np.ndarray) -> np.ndarray:
        """Log-probability of each word, given its number."""
        shares = np.append(self.log_rest, np.float32(0))[np.where(number < OWN_NUMBERS, SHARED_NUMBERS, number - OWN_NUMBERS)]
        if len(self.words):
            at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
            shares = np.where(self.words[at] == words, self.log_share[at], shares)
        return shares


def frequent_words(docs: DataFrame) -> Vocabulary:
    """All words that occur more than once in ``docs``, with their shares.

    Any other word counts as seen once, which is exact for the words of ``docs``.
    """
    def tally(batches):
        for batch in batches:
            for part in slices(batch.column("text")):
                words, counts = np.unique(word_hashes(part)[1], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])

    counts = written(docs.select("text").mapInArrow(tally, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word_counts")
    known = counts.where("n > 1").toArrow()
    words, n = known["word"].to_numpy(), known["n"].to_numpy()
    order = np.argsort(words.view(np.uint64))
    words, n = words[order], n[order]
    own = np.sort(np.lexsort((words, -n))[:OWN_NUMBERS])
    total = np.zeros(SHARED_NUMBERS)
    for row in counts.groupBy(F.pmod("word", F.lit(SHARED_NUMBERS)).alias("shared")).agg(F.sum("n").alias("n")).collect():
        total[row.shared] = row.n
    np.subtract.at(total, words[own] % SHARED_NUMBERS, n[own])
    # One more place in each total is for a word that the documents lack.
    log_rest = -np.log(total + 1)
    log_share = np.log(n) + log_rest[words % SHARED_NUMBERS]
    log_share[own] = 0
    words = words.view(np.uint64)
    return Vocabulary(words[own], words, log_share.astype(np.float32), log_rest.astype(np.float32))


def numbered(texts: pa.Array, own: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(row, hash, number, embedding rows of the neighbours) of each word."""
    row, words = word_hashes(texts)
    number = OWN_NUMBERS + words.view(np.int64) % SHARED_NUMBERS
    if len(own):
        at = np.minimum(np.searchsorted(own, words), len(own) - 1)
        number = np.where(own[at] == words, at, number)
    around = np.empty((2 * SIDE, len(words)), np.int64)
    around[:] = np.arange(1, 2 * SIDE + 1)[:, None] * NUMBERS - 1
    for gap in range(1, SIDE + 1):
        same = row[gap:] == row[:-gap]
        for place, near, at in ((SIDE - gap, number[:-gap], slice(gap, None)), (SIDE + gap - 1, number[gap:], slice(None, -gap))):
            around[place, at] = np.where(same, near, NUMBERS - 1) + place * NUMBERS
    return row, words, number, np.ascontiguousarray(around.T)


def _forward(weights: Weights, around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hidden layer with a last column of ones, output) for some places.

    The output is shifted to a largest value of 0 only where its exponential could be too large.
    """
    embedding, output = weights
    hidden = np.ones((len(around), HIDDEN + 1), np.float32)
    np.tanh(sum(embedding.take(around[:, k], axis=0) for k in range(2 * SIDE)), out=hidden[:, :-1])
    logits = hidden @ output
    if np.abs(output).sum(axis=0).max() > LARGEST_POWER:
        logits -= logits.max(axis=1, keepdims=True)
    return hidden, logits


_ONES = np.ones(NUMBERS, np.float32)  # a product with it adds up rows much faster than sum


def log_probabilities(weights: Weights, number: np.ndarray, around: np.ndarray) -> np.ndarray:
    """Of the numbers at some places, given their neighbours."""
    _, logits = _forward(weights, around)
    own = logits[np.arange(len(number)), number]
    return own - np.log(np.exp(logits, out=logits) @ _ONES)


def train_step(weights: Weights, number: np.ndarray, around: np.ndarray, rate: float = RATE) -> None:
    """One gradient step on the mean log-probability of the masked words, in place."""
    embedding, output = weights
    hidden, slope = _forward(weights, around)
    np.exp(slope, out=slope)
    step = np.float32(rate / len(number))
    slope *= (step / (slope @ _ONES))[:, None]
    slope[np.arange(len(number)), number] -= step
    back = (slope @ output[:-1].T) * (1 - hidden[:, :-1] ** 2) * 8
    output -= hidden.T @ slope
    # Single values are subtracted much faster than rows.
    places = (around * HIDDEN)[:, :, None] + np.arange(HIDDEN)
    np.subtract.at(embedding.reshape(-1), places.ravel(), np.repeat(back[:, None], 2 * SIDE, axis=1).ravel())


def targets(words: int, number_of_round: int, rounds: int) -> np.ndarray:
    """Positions of the words that are masked in a round; over all rounds, each word is masked once."""
    return np.arange(number_of_round, words, rounds)


def initial_weights(seed: int = 0) -> Weights:
    dice = np.random.default_rng(seed)
    embedding, output = dice.normal(0, 0.1, (2 * SIDE * NUMBERS, HIDDEN)), dice.normal(0, 0.1, (HIDDEN, NUMBERS))
    return embedding.astype(np.float32), np.append(output, np.zeros((1, NUMBERS)), axis=0).astype(np.float32)


def _flat(weights: Weights) -> np.ndarray:
    return np.concatenate([w.ravel() for w in weights])


def _shaped(flat: np.ndarray) -> Weights:
    first = 2 * SIDE * NUMBERS * HIDDEN
    return flat[:first].reshape(-1, HIDDEN).copy(), flat[first:].reshape(-1, NUMBERS).copy()


def train(docs: DataFrame, vocabulary: Vocabulary, rounds: int = ROUNDS) -> Weights:
    """Weights learned from all documents, the mean over partitions weighted by their words."""
    context = docs.sparkSession.sparkContext
    flat = _flat(initial_weights())
    for number_of_round in range(rounds):
        start = context.broadcast((vocabulary.own, flat))

        def learn(batches, start=start, turn=number_of_round):
            own, before = start.value
            weights, seen = _shaped(before), 0
            dice = np.random.default_rng(TaskContext.get().partitionId())
            for batch in batches:
                for part in slices(batch.column("text"), SLICE_BYTES):
                    _, _, number, around = numbered(part, own)
                    masked = dice.permutation(targets(len(number), turn, rounds))
                    for at in range(0, len(masked), BATCH):
                        some = masked[at:at + BATCH]
                        train_step(weights, number[some], around[some])
                    seen += len(masked)
            if seen:
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(before), dtype=np.int32)), pa.array(_flat(weights).astype(float) * seen),
                                                  pa.array(np.full(len(before), seen, np.int64))], ["place", "weight", "seen"])

        # The rows grow with the partitions and are added up in the shuffle;
        # what comes back has the network's fixed size.
        mean = docs.select("text").mapInArrow(learn, "place int, weight double, seen long") \
            .groupBy("place").agg((F.sum("weight") / F.sum("seen")).alias("weight")).toPandas()
        if len(mean):
            flat = np.zeros(len(flat), np.float32)
            flat[mean["place"].to_numpy()] = mean["weight"].to_numpy()
    return _shaped(flat)


def score(docs: DataFrame, vocabulary: Vocabulary, weights: Weights) -> DataFrame:
    """(doc_id, n_words, log_likelihood, per_word) for every row of ``docs``.

    log_likelihood is 0 and per_word null for a text without words, or null.
    """
    shared = docs.sparkSession.sparkContext.broadcast((tuple(vocabulary), weights))

    def apply(batches):
        known, network = Vocabulary(*shared.value[0]), shared.value[1]
        for batch in batches:
            counts, sums = [np.zeros(0, np.int64)], [np.zeros(0)]
            for part in slices(batch.column("text"), SLICE_BYTES):
                row, words, number, around = numbered(part, known.own)
                value = known.log_shares(words, number).astype(float)
                for at in range(0, len(number), SCORE_BATCH):
                    value[at:at + SCORE_BATCH] += log_probabilities(network, number[at:at + SCORE_BATCH], around[at:at + SCORE_BATCH])
                counts.append(np.bincount(row, minlength=len(part)).astype(np.int64))
                sums.append(np.bincount(row, value, len(part)).astype(float))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.concatenate(counts)), pa.array(np.concatenate(sums))],
                                             ["doc_id", "n_words", "log_likelihood"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(apply, f"doc_id {kind}, n_words long, log_likelihood double") \
        .withColumn("per_word", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words")))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How predictable each document is to a model of all documents."""
    docs = read_table(spark, data_dir, "documents")
    vocabulary = frequent_words(docs)
    return score(docs, vocabulary, train(docs, vocabulary))
