"""Token counts of whole texts, with very long texts encoded in overlapping chunks.

A tokenizer needs tens of bytes of memory for every byte it encodes, and one
text is one task's work.  So texts of more than ``CHUNK`` characters are cut
into chunks that many tasks encode.  A cut changes the tokens next to it, hence
neighbours overlap, and their tokens are spliced where both agree:

1. Each chunk is encoded with the offsets of its tokens.
2. In every overlap both neighbours look for the end of a word closest to the
   middle.  No tokenizer rule reaches across it: letters and digits never share
   a word with white space or punctuation that follows them.  It counts only if
   no token spans it, as a special string in the text might.
3. Tokens are taken from one chunk up to the common boundary, and from the next
   one after it.  Texts where two neighbours share no boundary are done again
   with longer chunks and overlaps, at last in one piece.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, Window, functions as F
from tokenizers import Tokenizer

from paddock.functions.joins import broadcast_if_small
from paddock.llm.tables import Work

CHUNK, OVERLAP = 1 << 16, 1 << 9
WIDEN = 8
_TOGETHER = 64  # texts encoded in one call
_WORD_END = regex.compile(r"(?<=[\p{L}\p{N}])(?=[\s\p{P}\p{S}])")


@cache
def load_tokenizer(path: str) -> Tokenizer:
    """The tokenizer in a ``.json`` file, without truncation or padding."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@cache
def _margin(path: str) -> int:
    """Characters at a chunk's cut ends where a special string may be cut off."""
    added = load_tokenizer(path).get_added_tokens_decoder().values()
    return max((len(t.content) for t in added), default=0)


def cut_chunks(text: str, chunk: int, overlap: int) -> Iterator[tuple[int, int, int, str]]:
    """(number, start, middle of the next overlap, characters) of every chunk of ``text``."""
    for number, low in enumerate(range(0, len(text), chunk)):
        start = max(0, low - overlap)
        yield number, start, low + chunk, text[start:low + chunk + overlap]


def boundary(piece: str, middle: int, overlap: int, margin: int, starts: np.ndarray, ends: np.ndarray) -> int | None:
    """The end of a word closest to ``middle`` of an overlap that no token of ``piece`` spans."""
    low, high = middle - overlap + margin, min(middle + overlap, len(piece)) - margin
    found = [m.start() for m in _WORD_END.finditer(piece, max(low, 0), max(high, 0))]
    for at in sorted(found, key=lambda b: (abs(b - middle), b)):
        before = int(np.searchsorted(starts, at))
        if not before or ends[before - 1] <= at:
            return at
    return None


def count_in_chunk(path: str, number: int, start: int, following: int, piece: str, overlap: int) -> tuple[int, int, int]:
    """(tokens, first boundary, last boundary): the tokens between the chunk's two boundaries.

    Boundaries are places in the whole text; -1 stands for none found, and the
    text's own ends are boundaries too.
    """
    encoded = load_tokenizer(path).encode(piece, add_special_tokens=False)
    starts, ends = np.array(encoded.offsets, np.int64).reshape(-1, 2).T
    margin, low, high = _margin(path), 0, len(piece)
    if number:
        low = boundary(piece, overlap, overlap, margin, starts, ends)
    if start + len(piece) > following:
        high = boundary(piece, following - start, overlap, margin, starts, ends)
    if low is None or high is None:
        return 0, -1 if low is None else start + low, -1 if high is None else start + high
    tokens = np.searchsorted(starts, high) - np.searchsorted(starts, low) if high < len(piece) else len(starts) - np.searchsorted(starts, low)
    return int(tokens), start + low, start + high


def count_long_texts(texts: DataFrame, path: str, work: Work, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """``text_key`` and ``n_tokens`` of texts (``text_key``, ``text``) of any length."""
    done, left, attempt = [], texts, 0
    while not done or not left.isEmpty():

        def cut(batches: Iterator[pd.DataFrame], chunk=chunk, overlap=overlap) -> Iterator[pd.DataFrame]:
            for b in batches:
                for key, text in zip(b["text_key"], b["text"]):
                    for number, start, following, piece in cut_chunks(text, chunk, overlap):
                        yield pd.DataFrame({"text_key": [key], "number": number, "start": start, "following": following, "piece": piece})

        def count(batches: Iterator[pd.DataFrame], overlap=overlap) -> Iterator[pd.DataFrame]:
            for b in batches:
                found = [count_in_chunk(path, *row, overlap) for row in zip(b["number"], b["start"], b["following"], b["piece"])]
                yield b[["text_key", "number"]].assign(**dict(zip(["tokens", "low", "high"], np.array(found).reshape(-1, 3).T)))

        chunks = left.mapInPandas(cut, "text_key string, number long, start long, following long, piece string")
        counted = work.keep(chunks.repartition("text_key", "number").mapInPandas(
            count, "text_key string, number long, tokens long, low long, high long"), f"chunks_{attempt}")
        after = F.lead("low").over(Window.partitionBy("text_key").orderBy("number"))
        spliced = work.keep(counted.withColumn("fits", (F.col("low") >= 0) & (F.col("high") >= 0) & F.coalesce(after == F.col("high"), F.lit(True)))
                            .groupBy("text_key").agg(F.sum("tokens").alias("n_tokens"), F.every("fits").alias("fits")), f"texts_{attempt}")
        done.append(spliced.where("fits").select("text_key", "n_tokens"))
        left = texts.join(broadcast_if_small(spliced.where("not fits").select("text_key")), "text_key", "left_semi")
        chunk, overlap, attempt = chunk * WIDEN, overlap * WIDEN, attempt + 1
    found = done[0]
    for more in done[1:]:
        found = found.unionByName(more)
    return found


def count_tokens(documents: DataFrame, path: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """One row per document row: ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens``.

    ``path`` names a ``.json`` tokenizer file that every machine can read.
    Counts are those of the whole text, without begin and end tokens; strings of
    special tokens inside a text count as such.  A null text is empty and has no
    tokens.  Rows that repeat a text get the same count.  Other columns are
    ignored; an empty table gives an empty result.
    """
    work = Work(documents.sparkSession, "token_counts")
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    size = F.octet_length("text").cast("long").alias("n_bytes")

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokenizer = load_tokenizer(path)
        for b in batches:
            found = []
            for at in range(0, len(b), _TOGETHER):
                found += map(len, tokenizer.encode_batch_fast(b.iloc[at:at + _TOGETHER].tolist(), add_special_tokens=False))
            yield pd.Series(found, dtype="int64")

    short = texts.where(F.length("text") <= chunk).select("doc_id", size, count("text").alias("n_tokens"))
    keyed = texts.where(F.length("text") > chunk).withColumn("text_key", F.sha2("text", 256))
    long = work.keep(keyed.select("doc_id", size, "text_key"), "long_documents")
    if long.isEmpty():
        return short
    found = count_long_texts(keyed.select("text_key", "text").dropDuplicates(["text_key"]), path, work, chunk, overlap)
    return short.unionByName(long.join(broadcast_if_small(found), "text_key").select("doc_id", "n_bytes", "n_tokens"))
