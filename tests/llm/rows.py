"""Made-up documents with the odd cases that every corpus operator has to take."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, keep_id string, size string, key string"


def documents(seed: int = 1, n: int = 60) -> list[tuple]:
    """Nulls in every column, empty, blank and very long texts, repeated rows, copies, and columns
    whose names operators also use."""
    rng = random.Random(seed)
    words = ["alpha", "Beta", "gamma", "delta", "eps", "ñandú", "日本", "x1", "don't", "end."]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(1, 40))) for _ in range(n // 2)]
    texts += [None, "", " ", "\t\n ", "...", "alpha\tbeta", "alpha beta", "alpha \n beta", "alpha  beta ", "\x0b\x0c\x1f", "a" * 3000,
              " ".join(rng.choice(words) for _ in range(30_000))]
    rows = []
    for i in range(n):
        text = texts[i] if i < len(texts) else rng.choice(texts)
        rows.append((i, text, rng.choice(["en", "fr", None]), rng.choice(["a", "a", "b", "é", "", None]), None, "x", "y", "z"))
    return rows + [rows[3], (None, "alpha beta", None, None, None, None, None, None), (None,) * 8]
