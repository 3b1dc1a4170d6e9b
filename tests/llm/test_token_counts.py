"""Token counts against encoding every text in one piece."""

import os
import random

import pytest

from paddock.llm import token_counts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# Pieces of made-up text that are hard to cut: special strings, parts of them, contractions, marks, no spaces.
PIECES = ["a", "b", "'s", "''", "é", "é", "1", "22", " ", "  ", "\n", ".", "!", "<|endoftext|>", "<|endof", "text|>", "漢字", "。",
          "Σ", "hello ", "Stone", " ", "ß"]


def texts():
    rnd = random.Random(1)
    return ["".join(rnd.choice(PIECES) for _ in range(rnd.choice([0, 5, 50, 500, 3000]))) for _ in range(80)] + \
        ["x" * 3000, "ab" * 2000 + " .", None, "." * 1500, "漢" * 900 + "。" * 3, "same text", "same text"]


@pytest.mark.parametrize("chunk, overlap", [(64, 24), (200, 60), (token_counts.CHUNK, token_counts.OVERLAP)])
def test_counts_equal_whole_texts(spark, chunk, overlap):
    # Large ids beside a null one stay exact.
    rows = [(2**60 + i, t, "x") for i, t in enumerate(texts())] + [(None, "hello world", None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    encode = token_counts.load_tokenizer(PATH).encode
    want = {i: (len((t or "").encode()), len(encode(t or "", add_special_tokens=False))) for i, t, _ in rows}
    found = token_counts.count_tokens(documents, PATH, chunk, overlap).collect()
    assert len(found) == len(rows) and {r.doc_id: (r.n_bytes, r.n_tokens) for r in found} == want


def test_empty_table(spark):
    assert token_counts.count_tokens(spark.createDataFrame([], "doc_id long, text string"), PATH).count() == 0
