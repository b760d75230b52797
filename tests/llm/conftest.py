"""Small documents made up for the tests: odd, repeated, long and empty ones."""

import random

import pytest

WORDS = "the of and to in that it with as for was on are by this have not but from they ålder straße niño d'été 東京 x9 42".split()


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + ("" if rng.random() < 0.5 else str(rng.randrange(99))) for _ in range(n))


@pytest.fixture(scope="session")
def odd_texts() -> list:
    """Invented texts: null, empty, blank, control characters, specials, long words, copies."""
    rng = random.Random(5)
    made = [sentence(rng, n) for n in (1, 2, 3, 13, 60, 400)]
    return [
        None, "", " ", "\n\n\t", "word", "A\x1cB \x1f c", "it's we'll x'r e'ree 's", "<|endoftext|> and <|startoftext|>x", "a" * 3000,
        "tab\tand nbsp　wide  double   triple", "ΑΣ ΣΑΣ İstanbul ǅ", "é combining", "😀😀 emoji👩‍👩‍👧", "\x00null\x7f", "12345 67,8.9 !!! ...",
        *made, made[3], made[5], made[5] + " more",
    ]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The odd texts as documents with a repeated row and columns named like results."""
    rows = [(i, t, None if i % 7 == 0 else f"src{i % 3}", 1, "x", 2.0) for i, t in enumerate(odd_texts)]
    return spark.createDataFrame(rows + [rows[5]], "doc_id long, text string, source string, shard int, token_ids string, score double")
