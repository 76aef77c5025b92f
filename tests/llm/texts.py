"""Small made-up documents for the corpus operators."""

from __future__ import annotations

import random

WORDS = ("river stone cloud lantern meadow copper violet harbour winter candle thunder maple silver orchard "
         "falcon ribbon marble canyon willow ember quartz saddle pepper anchor velvet comet timber").split()
DOCS = "doc_id long, text string, lang string, source string, class_id string, row int"


def prose(seed: int, n: int, words: list[str] = WORDS) -> str:
    """``n`` words drawn with a seed."""
    rng = random.Random(seed)
    return " ".join(rng.choice(words) + str(rng.randrange(40)) for _ in range(n))


def table(spark, texts: dict | list):
    """Documents with the given texts, and two columns whose names operators use themselves."""
    items = texts.items() if isinstance(texts, dict) else texts
    rows = [(i, t, "en", f"s{(i or 0) % 3}" if (i or 0) % 7 else None, "x", 1) for i, t in items]
    return spark.createDataFrame(rows, DOCS)


ODD = {1: None, 2: "", 3: " \t\n ", 4: "one", 5: "... !!! 123", 6: "long " * 60_000, 7: "é中\U0001f600 mixed İ"}
