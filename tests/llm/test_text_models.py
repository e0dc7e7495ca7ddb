"""Toxicity and language models by what they have to tell apart."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa

from dealscope.llm import lm_score, toxicity
from llm.odd_documents import odd_texts, prose, table


def insults(seed: int) -> str:
    """Harmless made-up words stand in for toxic ones."""
    dice, words = random.Random(seed), prose(seed, 60).split()
    words.insert(dice.randrange(60), dice.choice(["grumblefink", "snorkwit", "blatherclod"]) + " you")
    return " ".join(words)


def test_toxic_documents_are_told_from_others(spark):
    texts = [(n, insults(n) if n % 4 == 0 else prose(n, 60)) for n in range(1200)]
    docs = table(spark, texts + odd_texts())
    labels = spark.createDataFrame([(n, int(n % 4 == 0)) for n in range(100, 1000)] + [(None, 1), (1100, None)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score(table(spark, texts), toxicity.train(docs, labels)).collect()}
    assert all((scores[n] >= 0.5) == (n % 4 == 0) for n in range(1000, 1200))
    kept = toxicity.drop_toxic(docs, labels)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} >= {1, 2, 3, None, 6}


def test_no_labels_and_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    rows = toxicity.score(table(spark, odd_texts()), toxicity.train(table(spark, odd_texts()), none)).collect()
    assert len(rows) == len(odd_texts()) and all(0 <= r.score < 0.5 for r in rows)
    assert toxicity.drop_toxic(table(spark, []), none).count() == 0


def test_shuffled_words_score_lower(spark):
    """Sentences of fixed order are learned, so held-out ones beat their own words in random order."""
    parts = ["the old miller", "walked slowly", "to the river", "and counted", "seven white boats"]
    dice = random.Random(2)

    def text() -> str:
        return " ".join(" ".join(parts) for _ in range(dice.randrange(5, 30)))

    docs = table(spark, [(n, text()) for n in range(600)] + odd_texts()[-10:])
    vocabulary = lm_score.frequent_words(docs)
    weights = lm_score.train(docs, vocabulary)
    ordered = [text() for _ in range(20)]
    mixed = [" ".join(random.Random(n).sample(t.split(), len(t.split()))) for n, t in enumerate(ordered)]
    found = {r.doc_id: r for r in lm_score.score(table(spark, [*enumerate(ordered + mixed), (90, None), (91, "")]), vocabulary, weights).collect()}
    assert all(found[n].per_word > found[20 + n].per_word + 0.5 for n in range(20))
    assert found[90][1:] == found[91][1:] == (0, 0.0, None)
    empty = table(spark, [])
    assert lm_score.score(empty, lm_score.frequent_words(empty), lm_score.train(empty, lm_score.frequent_words(empty))).count() == 0


def test_known_words_score_higher_than_garbled_ones(spark):
    """All words here are made up; the garbled ones share a number with the word they replace."""
    dice = random.Random(3)
    names = ["".join(dice.choices("abcdefghij", k=7)) for _ in range(3000)]
    texts = [(n, " ".join(dice.choices(names, k=100))) for n in range(300)]
    vocabulary = lm_score.frequent_words(table(spark, texts))
    assert len(vocabulary.words) == sum(n > 1 for n in Counter(w for _, text in texts for w in text.split()).values())

    def number(word: str) -> int:
        return int(lm_score.numbered(pa.array([word]), vocabulary.own)[2][0])

    real = next(w for w in names if number(w) >= lm_score.OWN_NUMBERS)
    garbled = next(w for n in range(10_000) if number(w := f"x{real}{'q' * (n % 9)}{chr(97 + n % 26)}{chr(97 + n // 26 % 26)}") == number(real))
    pair = [(1, f"{names[0]} {real} {names[1]}"), (2, f"{names[0]} {garbled} {names[1]}")]
    found = {r.doc_id: r.log_likelihood for r in lm_score.score(table(spark, pair), vocabulary, lm_score.initial_weights()).collect()}
    assert found[1] > found[2] + 0.5


def test_every_word_is_masked_once():
    rounds = lm_score.ROUNDS
    masked = [int(at) for n in range(rounds) for at in lm_score.targets(1001, n, rounds)]
    assert sorted(masked) == list(range(1001))
