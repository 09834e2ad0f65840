"""Small tables for the tests of the corpus jobs; all their texts are made up."""

from __future__ import annotations

import random

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, print string, size string"


@pytest.fixture(scope="session")
def made(spark):
    """Builds ``documents`` from texts or (id, text) pairs, with two extra columns whose names the jobs use themselves."""

    def build(rows, sources=("a",)):
        pairs = [r if isinstance(r, tuple) else (i, r) for i, r in enumerate(rows)]
        return spark.createDataFrame([(i, t, "en", sources[k % len(sources)], len(t or ""), "x", "y") for k, (i, t) in enumerate(pairs)], DOCS)

    return build


@pytest.fixture(scope="session")
def prose():
    """Invented words, the same for each seed."""

    def words(n: int, seed: int, vocabulary: int = 4000) -> str:
        draw = random.Random(seed)
        return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(n))

    return words


#: Texts that a job must stand: null, empty, blank, one word, other white space, one character, no ASCII, and a very long one.
ODD = [None, "", "  \n\t ", "one", "a\x0bb\x0cc\r\nd", "x", "é ü 漢字 🙂   z", "long " * 50_000]
