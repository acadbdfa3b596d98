"""Small document tables; all texts are made up for the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, source string, score string, slot string, row string"
WORDS = "amber birch cedar delta ember fjord grove haven inlet jetty kelp larch mossy north ocean pines quill ridge stone tidal".split()


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(("", "", "s", "ing", "ed", ".")) for _ in range(words))


def odd_rows() -> list[tuple]:
    """Nulls in every column, empty and very long texts, repeated rows, and columns whose names results use."""
    long = prose(1, 30_000)
    return [
        (1, prose(2, 80), "a", "x", "y", "z"),
        (1, prose(2, 80), "a", "x", "y", "z"),
        (2, None, "b", None, None, None),
        (3, "", None, "x", "y", "z"),
        (4, "   \n\t ", "b", "x", "y", "z"),
        (5, long, "a", "x", "y", "z"),
        (6, prose(2, 80), "a", "x", "y", "z"),
        (7, "één wörd", "c", "x", "y", "z"),
        (None, prose(3, 60), None, None, None, None),
        (None, None, None, None, None, None),
    ]


def odd_documents(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA)


def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
