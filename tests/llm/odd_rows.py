"""Small document tables with odd rows, made up for the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string"


def documents(spark, extra=()):
    """Nulls in every column, empty and blank texts, repeated rows, ties, one very long text, and a clashing column name."""
    draw = random.Random(5)
    words = [draw.choice("bcdfgklmnprst") + draw.choice("aeiou") + draw.choice("xyz ") .strip() + str(i % 7) for i in range(400)]

    def prose(n):
        return " ".join(draw.choice(words) for _ in range(n))

    base, long = prose(120), prose(30000)
    rows = [(1, base, "aa", "s1", 1), (2, base, "aa", "s1", 1), (3, base + " end", "aa", None, 1), (4, base.replace(" ", "\n"), "bb", "s2", 1),
            (5, None, "aa", "s1", 1), (6, "", "aa", "s2", 0), (7, " \t\n", None, None, None), (8, long, "bb", "s3", 2), (9, "one Two", "bb", "s3", 2),
            (None, prose(60), "aa", "s1", 2), (10, "ONE two", "bb", "s3", 2), (11, "é😀 ünï ", None, "s2", 3)]
    rows += [(12, prose(80), "aa", "s1", 4)] * 3 + [(20 + i, prose(70), "aa", "s4", 5) for i in range(12)] + list(extra)
    return spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def as_tuples(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)
