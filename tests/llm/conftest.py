import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard int, size string, root string, n long, kept string"


def make_rows(seed: int = 0, n: int = 120) -> list[tuple]:
    """Documents of invented words: fresh ones, exact and edited copies, shared passages and odd texts."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdefgo") for _ in range(rng.randint(1, 7))) for _ in range(400)]
    texts = []
    passage = " ".join(rng.choice(words) for _ in range(60))
    for i in range(n):
        kind = i % 6
        if kind == 1 and texts:
            text = rng.choice(texts) or ""
        elif kind == 2 and texts:
            parts = (rng.choice(texts) or "").split(" ")
            for _ in range(rng.randint(0, 4)):
                parts[rng.randrange(len(parts))] = rng.choice(words)
            text = " ".join(parts)
        elif kind == 3:
            text = " ".join(rng.choice(words) for _ in range(20)) + "\n" + passage
        else:
            text = "\n".join(" ".join(rng.choice(words) for _ in range(rng.randint(1, 30))) for _ in range(4))
        texts.append(text)
    texts += ["", None, " \t\n", "x", "é ß", "A b", "a B", "é" * 60, " ".join(rng.choice(words) for _ in range(30_000))]
    clash = (7, "size", "root", 1, "kept")
    return [(i, t, "en" if i % 3 else None, [None, "a", "b", "é"][i % 4], None, *clash) for i, t in enumerate(texts)]


@pytest.fixture(scope="session")
def rows():
    return make_rows()


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
