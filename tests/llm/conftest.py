"""Builders of small tables of documents."""

from __future__ import annotations

import os
import random

import pytest

SCHEMA = "doc_id bigint, text string, source string, n_words string, run string, record string"


@pytest.fixture(scope="session")
def documents(spark):
    """Rows of (id, text) or (id, text, source) as a table that also has
    columns named like those that the operators make."""
    def build(rows):
        rows = [(*r, None)[:3] for r in rows]
        return spark.createDataFrame([(*r, "x", None, "y") for r in rows], SCHEMA).repartition(3)

    return build


@pytest.fixture(scope="session")
def rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="session")
def corpus() -> list[tuple[int, str | None]]:
    """Made-up documents: shared passages, copies, near copies, white space of
    all kinds, null, empty, one-word and very long texts."""
    rng = random.Random(5)
    words = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in ("", "n", "r", "st")]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage, base = text(40), text(120).split()
    rows: list[tuple[int, str | None]] = [(-1500, text(30) + " " + passage), (7, None), (8, ""), (9, " \t\n"), (10, "one"), (11, "Two x words"), (12, "two x WORDS")]
    rows += [(1000 + 700 * i, f"{text(rng.randrange(60))}\n{passage if i % 3 else text(9)}\x0b {text(rng.randrange(40))}") for i in range(30)]
    for i in range(40):
        near = list(base)
        for _ in range(i % 7):
            near[rng.randrange(len(near))] = rng.choice(words)
        rows.append((50_000 + i, " ".join(near)))
    rows += [(60_000 + i, " ".join(base)) for i in range(12)]
    rows += [(70_000, text(20_000)), (70_001, "ab " * 5000), (1 << 60, passage)]
    return rows
