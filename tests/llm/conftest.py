"""Documents made up for the tests, odd ones included."""

from __future__ import annotations

import random

import pytest

WORDS = "the of and river stone quiet market seven lamp green under token walk night paper cloud ship rain".split()


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "", ",", ".\n"]) for _ in range(n))


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    rng = random.Random(3)
    made = [prose(rng, n) for n in (1, 2, 3, 5, 40, 60, 200, 900)]
    odd = [
        None, "", " ", "\n\n", "one", "one\x0btwo\x0cthree\r\nfour", "non breaking   spaces", "ÉCOLE Straße 東京 😀 😀",
        "same line\nsame line\n\nsame line\n other", "a b c a b c a b c d", "x " * 30_000, "#*$ %& |<> ##",
    ]
    return made + odd + made[4:6]


@pytest.fixture(scope="session")
def docs(spark, texts):
    rows = [(i, text, f"s{i % 3}" if i % 5 else None) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3).cache()
