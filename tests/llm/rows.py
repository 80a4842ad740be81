"""Made-up corpus rows for the tests: copies, ties, nulls, empty and long texts."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, words string, kept string"


def words(seed: int, n: int) -> list[str]:
    chance = random.Random(seed)
    return ["".join(chance.choice("abcdefghiäß") for _ in range(chance.randint(1, 8))) for _ in range(n)]


def texts() -> list[str | None]:
    base = words(1, 120)
    near = [*base[:60], "other", *base[61:]]
    shared = " ".join(words(2, 90))
    found = [" ".join(base), " ".join(near), " ".join(base).upper(), " ".join(base[:50]), shared, f"x {shared} y",
             " ".join(words(3, 40)) + "\n" + shared + "\n" + " ".join(words(4, 40)), "a " * 900, "aaaa" * 300,
             "one two three", "one two three", "", None, None, " \n\t ", "#$% " * 30, "one\ntwo words here and more\ntwo words here and more"]
    found += [" ".join(words(10 + i, 30 + 7 * i)) for i in range(12)]
    return found + [" ".join(words(50, 20_000))]


def documents(spark):
    """Columns beside the expected ones carry names that operators use themselves."""
    rows = [(i, t, "en", f"host{i % 3}" if i % 5 else None, None, "k", "w", None) for i, t in enumerate(texts())]
    rows += [rows[0], (None, rows[0][1], *rows[0][2:]), (None, None, None, None, None, None, None, None), (3, "another text under a used id", *rows[0][2:])]
    return spark.createDataFrame(rows, SCHEMA)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)
