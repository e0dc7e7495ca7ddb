"""Small document tables with odd rows; every text is made up for the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, source string, `key` string, node long, gone_lines string, text_sha256 string, row long"
WORDS = "amber basin cedar delta ember fjord grove heath inlet jetty knoll ledge marsh notch ocean plain".split()


def prose(seed: int, words: int) -> str:
    dice = random.Random(seed)
    return " ".join(dice.choice(WORDS) + str(dice.randrange(40)) for _ in range(words))


def changed(text: str, seed: int, count: int = 1) -> str:
    """``text`` with some words replaced."""
    dice, words = random.Random(seed), text.split(" ")
    for _ in range(count):
        words[dice.randrange(len(words))] = "altered"
    return " ".join(words)


def table(spark, texts: list[tuple[int | None, str | None]]):
    """A documents table whose further columns carry names that operators use themselves."""
    return spark.createDataFrame([(i, t, None, "k", 1, "g", "s", 2) for i, t in texts], SCHEMA)


def odd_texts() -> list[tuple[int | None, str | None]]:
    """Null and empty texts, a null id, a repeated row, copies, near copies, a very long text and rare characters."""
    base = [(n, prose(n, 150)) for n in range(10, 22)]
    near = [(100 + n, changed(text, n)) for n, text in base[:6]]
    copies = [(200 + n, base[0][1]) for n in range(9)]
    return [*base, *near, *copies, (1, None), (2, ""), (3, "  \n\t "), (None, "no id at all"), (4, "One"), (4, "One"), (4, "two words"),
            (5, prose(5, 30_000)), (6, "Straße\u00a0é\u2003中文 🙂 <|endoftext|> don't  stop\r\n\n\nnow\u0085x"), (7, "a" * 5000)]
