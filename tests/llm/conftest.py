"""Small tables of made-up texts, odd rows included."""
from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, shard string"


def made_up_rows() -> list[tuple]:
    """Texts invented for the tests: copies, near copies, shared passages, nulls, blanks and a long text."""
    r = random.Random(4)
    words = ["".join(r.choice("abcdefgh") for _ in range(r.randint(1, 7))) for _ in range(900)]
    prose = lambda n: " ".join(r.choice(words) for _ in range(n))
    passage, long = prose(60), prose(5000)
    texts = [prose(r.randint(1, 150)) for _ in range(60)]
    texts += [prose(20) + "\n" + passage + " " + prose(r.randint(0, 30)) for _ in range(12)]
    texts += [texts[0], texts[0] + " \t", texts[0].replace(" ", "\n"), texts[1] + " Zebra", long, long + " end", long.replace(" ", "  ")]
    texts += [None, "", " ", "\x0b\x0c", "ÀÉ ß 中文", "a", "a a", "a " * 80, "x" * 9000, None, "1 2 3", passage[:150]]
    rows = [(i * 3 % 1009, t, r.choice(["en", "fr", None]), r.choice(["s", "s", "t", None]), 7, "clash", None) for i, t in enumerate(texts)]
    return [*rows, rows[3], (rows[5][0], "another text under a used id", "en", "s", 1, None, None), (None, "no id", None, None, None, None, None), (None, None, None, None, None, None, None)]


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    """Rows with null and repeated ids."""
    return made_up_rows()


@pytest.fixture(scope="session")
def unique(rows) -> list[tuple]:
    """Rows with an id of their own each."""
    return list({r[0]: r for r in reversed(rows) if r[0] is not None}.values())


@pytest.fixture(scope="session")
def table(spark):
    return lambda rows: spark.createDataFrame(rows, SCHEMA).repartition(3)
