from __future__ import annotations

import random

import pytest

SCHEMA = ("doc_id long, text string, source string, n_chars long, id long, key string, set_id string, copies int, "
          "document string, words string, count long, host string, cell int")


def words(draw: random.Random, n: int) -> list[str]:
    return ["".join(draw.choices("abcdefgh", k=draw.randint(2, 6))) for _ in range(n)]


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    """Made-up texts: near copies with replaced words, copies, short, empty, missing and very long ones."""
    draw = random.Random(3)
    out: dict[int, str | None] = {}
    for group in range(6):
        base = words(draw, draw.choice((12, 60, 150)))
        for _ in range(14):
            copy = list(base)
            for _ in range(draw.randint(0, max(1, len(base) // 25))):
                copy[draw.randrange(len(copy))] = words(draw, 1)[0]
            out[len(out) * 3] = draw.choice((" ", "\n", "  ")).join(copy)
    plain = " ".join(words(draw, 40))
    for text in (None, "", " \n\t", "one", "One", "two words", "three short words", plain, plain.upper(), plain,
                 " ".join(words(draw, 30_000)), "é ü 😀 #a $b |", "x " * 300, "same line\nsame line\n\nsame line\n"):
        out[len(out) * 3] = text
    return out


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with columns whose names the operators use themselves, and two rows repeated."""
    rows = [(i, t, f"host{i // 3 % 3}" if i % 5 else None, None, 1, "k", "s", 2, "d", "w", 3, "h", 4) for i, t in texts.items()]
    return spark.createDataFrame(rows + rows[:2], SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
