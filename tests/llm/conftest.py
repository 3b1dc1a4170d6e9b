import random

import pytest

WORDS = "river stone lamp garden window paper silver winter candle bridge market forest letter ocean mirror".split()


def prose(seed: int, words: int) -> str:
    """Made-up text for the tests."""
    rnd = random.Random(seed)
    return " ".join(rnd.choice(WORDS) + rnd.choice(["", "s", "ing", "ed", "ly"]) for _ in range(words))


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up documents: nulls, blanks, repeats, copies, and columns with names that operators use inside."""
    long = prose(1, 60_000)
    texts = [None, "", "  \n ", "12 34", "A.", prose(2, 300), prose(2, 300), prose(2, 290) + " x", prose(3, 200) + " Ünï 漢字",
             long, long[:200_000], "write to a.b@mail.example.com or +1 (555) 123-4567 now",
             "x" * 5000, "ab " * 700, prose(4, 40), "you idiot"]
    rows = [(i, t, None if i % 5 == 0 else "en", None if i % 3 == 0 else f"s{i % 2}", i, "v", 1) for i, t in enumerate(texts)]
    rows += [rows[5], rows[5], (None, prose(5, 50), None, None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, row string, "
                                       "shard int")
