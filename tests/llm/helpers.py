"""Small made-up tables for the corpus operators, with nulls, repeats and empty texts, and brute-force answers."""

import random
import re

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
# Names that operators use themselves must not disturb them.
CLASHING = {"shard": "1", "score": "2", "node": "3", "row_key": "4", "_salt": "5", "n_words": "6"}


def prose(seed: int, words: int) -> str:
    """Made-up text of random words."""
    rnd = random.Random(seed)
    return " ".join(rnd.choice(["river", "Stone", "wind,", "über", "mañana", "42", "light"]) + str(rnd.randrange(50)) for _ in range(words))


def odd_texts() -> list[tuple[int | None, str | None]]:
    """Ids and texts: near copies, an exact repeat, a repeated row, nulls, short, blank and very long texts."""
    base = prose(1, 120)
    return [(1, base), (2, base), (3, base + " end"), (4, base.replace("river", "lake", 1)), (5, prose(2, 100)), (6, None), (7, ""), (8, " \n\t"),
            (9, "two words"), (10, "Two  Words"), (11, prose(3, 6000)), (12, prose(3, 6000) + " tail"), (13, prose(4, 30)), (13, prose(4, 30)),
            (None, prose(5, 40)), (None, None), (14, "<|endoftext|> it's  \n\n ''s 漢字 \U0001f600")]


def documents(spark, rows=None, extra=False):
    frame = spark.createDataFrame([(i, t, "en", "src", len(t or "")) for i, t in (odd_texts() if rows is None else rows)], DOCUMENTS)
    if extra:
        from pyspark.sql import functions as F
        frame = frame.withColumns({name: F.lit(value) for name, value in CLASHING.items()})
    return frame


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def by_text(rows) -> list:
    return sorted(rows, key=repr)
