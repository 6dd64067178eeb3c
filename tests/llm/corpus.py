"""Small made-up corpora with the odd rows that operators must cope with."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, size string, start string"


def sentence(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 7))) for _ in range(words))


def rows(texts: list) -> list[tuple]:
    """Rows for texts, or for (id, text); extra columns bear names that operators use themselves."""
    out = []
    for i, text in enumerate(texts):
        doc_id, text = text if isinstance(text, tuple) else (i, text)
        out.append((doc_id, text, "en", None if i % 7 == 6 else f"s{i % 3}", "x", "y"))
    return out


def documents(spark, texts: list):
    return spark.createDataFrame(rows(texts), SCHEMA)


ODD = [None, "", " \t\n", "word", "Two words", "Two words", "é" * 50, "Çà et là ici", "a " * 30_000, "\n\n", "x\r\ny"]
