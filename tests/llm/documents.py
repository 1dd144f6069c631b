"""Small documents for the tests: copies, near copies, empty, very long and odd texts.

All texts are made up for the tests.
"""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, shard string"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))


def texts(seed: int = 7) -> list[str | None]:
    rng = random.Random(seed)
    base = sentence(rng, 300)
    out: list[str | None] = [None, "", " \t\n", "One", "one", "two words", base, base, base]
    for at in range(0, 300, 20):  # near copies: one word replaced
        words = base.split()
        words[at] = "Changed"
        out.append(" ".join(words))
    out += [sentence(rng, rng.randint(1, 80)) for _ in range(60)]
    out += ["Straße ÄÖ İstanbul 数据 42 " * 3, "x" * 50_000, "again " * 3000]
    return out


def table(spark, seed: int = 7):
    """Documents with two clashing extra columns, a missing id and repeated rows."""
    rows = [(i, t, "en", f"s{i % 4}" if i % 9 else None, len(t or ""), 5, "old")
            for i, t in enumerate(texts(seed))]
    rows += [rows[6], rows[6], (None, "no id here", None, "s1", 10, None, None)]
    return spark.createDataFrame(rows, SCHEMA)
