"""Invented texts shared by the tests of the text operators."""

from __future__ import annotations

import random

from pyspark.sql import SparkSession

SYLLABLES = "ba ce di fo gu ha je ki lo mu né pü ra sé ti vo".split()


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)]


def prose(rng: random.Random, n: int) -> str:
    """Made-up sentences of ``n`` words in some lines."""
    out, left = [], n
    while left > 0:
        k = min(left, rng.randint(4, 14))
        out.append(" ".join(words(rng, k)).capitalize() + "." + rng.choice([" ", " ", "\n"]))
        left -= k
    return "".join(out).strip()


def documents(spark: SparkSession, rows: list[tuple], extra: str = ""):
    """A documents table; ``extra`` adds columns to its schema."""
    return spark.createDataFrame(rows, f"doc_id long, text string{extra}")
