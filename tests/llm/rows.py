"""Small made-up document tables for the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Columns whose names could collide with what an operator computes.
EXTRA = ("size", "fingerprint", "key", "row", "doc", "n_words", "copies", "value", "bucket")


def prose(seed: int, n: int, vocabulary: int = 400) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def odd_documents() -> list[tuple]:
    """Nulls, empty and long texts, repeated rows, ties and copies."""
    long_text = prose(1, 30_000, 50_000)
    rows = [
        (1, None, None, None, None), (2, "", "en", "a", 0), (3, " \t\n\x0b\x0c\r ", "en", "a", 7),
        (4, long_text, "en", "a", len(long_text)), (5, "one", "en", "b", 3), (5, "one", "en", "b", 3),
        (None, "null key twice", "en", "b", 14), (None, "null key twice", "en", "b", 14),
        (6, "a b c a b c a b c", "en", None, 17), (7, "line\nline\n\nline \nother", "en", None, 20),
        (8, "éß中\U0001f600 # * $ % & | < >", "de", "b", 20), (9, "ONE", "en", "b", 3),
    ]
    for i in range(10, 70):
        text = prose(i % 45, 20 + i * 3)
        rows.append((i, text + (" tail" if i % 7 == 0 else ""), "en", f"s{i % 4}", len(text)))
    return rows


def documents(spark, rows=None, extra: bool = True):
    from pyspark.sql import functions as F

    df = spark.createDataFrame(odd_documents() if rows is None else rows, SCHEMA)
    return df.withColumns({name: F.lit(name) for name in EXTRA}) if extra else df
