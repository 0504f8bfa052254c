"""Small tables with odd rows: nulls, empty texts, repeats, ties and columns with clashing names."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, kept string"
SYLLABLES = {"en": "the of and ing tion er wh sh ou ble", "de": "der die und sch keit ung ein ver zu ß"}


def prose(chance: random.Random, lang: str, words: int) -> str:
    parts = SYLLABLES[lang].split()
    return " ".join("".join(chance.choices(parts, k=chance.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="session")
def texts() -> dict[int, tuple]:
    """doc_id: (text, lang, source), made up for the tests."""
    chance = random.Random(4)
    rows = {}
    for i in range(120):
        lang = chance.choice(["en", "de"])
        rows[i] = (prose(chance, lang, chance.choice([3, 40, 90])).capitalize(), lang, chance.choice(["a", "a", "b", None]))
    long = prose(chance, "en", 6000)
    rows |= {200: (long, "en", "a"), 201: (long + " end", "en", "a"), 202: (None, "en", "b"), 203: ("", None, None), 204: (" \n\t", "de", "a")}
    rows |= {205: ("12 34 !!", "en", "b"), 206: (rows[7][0] + "  ", "en", "b"), 207: (rows[7][0], None, "a"), 208: ("One word", "en", "b")}
    words = rows[200][0].split()
    for i in range(300, 330):  # a group of near copies
        own = words[:200]
        own[chance.randrange(200)] = f"x{i}"
        rows[i] = (" ".join(own), "en", "a")
    return rows


@pytest.fixture(scope="session")
def docs(spark, texts):
    rows = [(i, t, lang, source, len(t or ""), "clash", None) for i, (t, lang, source) in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).persist()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
