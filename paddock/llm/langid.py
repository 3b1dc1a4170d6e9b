"""Language identification with error-correcting output codes.

Every language gets a codeword of bits.  For each bit one binary classifier
over hashed letter n-grams tells the languages with a 1 from those with a 0
(a log-likelihood ratio with smoothed n-gram shares).  A text is given the
codeword that fits the classifiers' margins with the least loss, each bit
weighted by how far apart its two sides are.  Two codewords that fit almost
equally well flag the text as ambiguous.

The codewords only tell languages from each other.  Whether a text is in any of
them shows in how common its n-grams are in the language chosen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

UNKNOWN = "und"
# Texts that the classifiers learn from, drawn by a hash of the text.
TRAINING_ROWS = 12_000
DIMENSIONS = 1 << 14
# Below this share of the vote over the runner-up a text counts as ambiguous.
AMBIGUOUS_BELOW = 0.6
# A text is foreign if its n-grams are exp(1.5) times rarer in its language than if all n-grams were equally common.
# Random letters and other languages lie at -1.9 to -3.8, texts in a learned language above -0.2.
FOREIGN_BELOW = -1.5
# Shorter texts have too few n-grams to judge.
FEWEST_GRAMS = 100
_LETTERS = np.full(256, 32, np.uint8)
_LETTERS[128:] = np.arange(128, 256)
_LETTERS[ord("a"):ord("z") + 1] = _LETTERS[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
# Longer texts are counted in pieces of this many bytes, which bounds memory.
_PIECE = 1 << 22


def gram_counts(text: str) -> np.ndarray:
    """Counts of hashed 3- and 4-byte grams of the text's letters; other ASCII counts as space."""
    data = np.frombuffer(text.encode(), np.uint8)
    out = np.zeros(DIMENSIONS)
    for at in range(0, len(data), _PIECE):
        b = np.concatenate([[32], _LETTERS[data[max(0, at - 3) if at else 0:at + _PIECE]], [32]]).astype(np.uint32)
        b = b[np.append(True, (b[1:] != 32) | (b[:-1] != 32))]
        if len(b) < 3:
            continue
        three = (b[:-2] * 0x9E3779B1 ^ b[1:-1] * 0x85EBCA6B ^ b[2:] * 0xC2B2AE35) * np.uint32(0x27D4EB2F)
        four = (three[:-1] ^ b[3:] * np.uint32(0x165667B1)) * np.uint32(0x9E3779B1)
        out += np.bincount(three >> 18, minlength=DIMENSIONS)
        out += np.bincount(four >> 18, minlength=DIMENSIONS)
    return out


def codewords(n: int) -> np.ndarray:
    """``n`` rows of bits.

    Up to five languages get the exhaustive code (every way to split them in
    two).  More get random codes of 10 bits per doubling, the best separated of
    fifty draws.
    """
    if n < 2:
        return np.ones((n, 1), bool)
    if n <= 5:
        splits = [s for k in range(1, n) for s in combinations(range(n), k) if 0 in s]
        return np.array([[i in s for s in splits] for i in range(n)])
    rng, best = np.random.default_rng(0), None
    for _ in range(50):
        code = rng.random((n, int(10 * np.ceil(np.log2(n))))) < 0.5
        code = code[:, code.any(0) & ~code.all(0)]
        apart = min((code[i] != code[j]).sum() for i, j in combinations(range(n), 2))
        if best is None or apart > best[0]:
            best = apart, code
    return best[1]


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray
    commonness: np.ndarray  # by n-gram and language, the logarithm of its share over an equal share

    def decode(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(index of the nearest codeword, its share of the vote) for each row of bit margins."""
        sign = np.where(self.code, 1.0, -1.0)
        loss = np.logaddexp(0, -margins[:, None, :] * sign[None]) @ self.trust
        vote = np.exp(loss.min(1, keepdims=True) - loss)
        return loss.argmin(1), 1 / vote.sum(1)


def train(documents: DataFrame, rows: int = TRAINING_ROWS) -> LanguageModel:
    """Learn from about ``rows`` documents that have a text and a language.

    Tasks send up sums of n-gram counts per language, which are added by Spark;
    the driver gets one row per language and n-gram bucket.
    """
    known = documents.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    share = min(1.0, rows / max(1, known.select("lang").count()))
    drawn = known.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for b in batches:
            for lang, text in zip(b["lang"], b["text"]):
                sums[lang] = sums.get(lang, 0) + gram_counts(text)
        for lang, n in sums.items():
            gram = np.flatnonzero(n)
            yield pd.DataFrame({"lang": lang, "gram": gram, "n": n[gram]})

    table = (drawn.select("lang", "text").mapInPandas(count, "lang string, gram int, n double")
             .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    languages = tuple(sorted(table["lang"].unique()))
    shares = np.full((len(languages), DIMENSIONS), 0.5)
    shares[[languages.index(x) for x in table["lang"]], table["gram"].astype(int)] += table["n"]
    shares /= shares.sum(1, keepdims=True)
    code, commonness = codewords(len(languages)), np.log(shares * DIMENSIONS).T
    if len(languages) < 2:
        return LanguageModel(languages, code, np.zeros((DIMENSIONS, 1)), np.ones(1), commonness)
    ones = np.array([shares[bit].mean(0) for bit in code.T])
    zeros = np.array([shares[~bit].mean(0) for bit in code.T])
    weights = np.log(ones / zeros)
    trust = ((ones - zeros) * weights).sum(1)
    return LanguageModel(languages, code, weights.T, trust / trust.mean(), commonness)


def identify(documents: DataFrame, model: LanguageModel, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of every document with ``lang_pred``, ``score``, ``ambiguous`` and ``foreign``.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text when the model learned no language.  ``score`` is the chosen
    language's share of the vote.  ``foreign`` marks texts that are in none of
    the learned languages, such as random letters.
    """

    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            known = np.array([t is not None and any(map(str.isalpha, t)) for t in batch], bool)
            if not model.languages:
                known[:] = False
            names, scores, foreign = np.full(len(batch), UNKNOWN, object), np.zeros(len(batch)), np.zeros(len(batch), bool)
            if known.any():
                # For each text its margins, how common its n-grams are in each language, and their number.
                found = np.array([gram_counts(t) @ evidence for t in batch[known]])
                margins, common, grams = np.split(found, [model.weights.shape[1], -1], 1)
                best, scores[known] = model.decode(margins)
                names[known] = np.array(model.languages, object)[best]
                foreign[known] = (grams[:, 0] >= FEWEST_GRAMS) & (common[np.arange(len(best)), best] < FOREIGN_BELOW * grams[:, 0])
            yield pd.DataFrame({"lang_pred": names, "score": scores, "ambiguous": known & (scores < AMBIGUOUS_BELOW), "foreign": foreign})

    evidence = np.hstack([model.weights, model.commonness, np.ones((DIMENSIONS, 1))])
    udf = F.pandas_udf(predict, "lang_pred string, score double, ambiguous boolean, foreign boolean")
    return documents.select(*keep, udf("text").alias("_found")).select(*keep, "_found.*")


def held_out(key: Column) -> Column:
    """A fixed quarter of the documents that no classifier learns from."""
    return F.crc32(key.cast("string").cast("binary")) % 4 == 2


def identify_documents(documents: DataFrame) -> DataFrame:
    """Train on three quarters of the documents and predict all of them.

    One row per document row: ``doc_id``, ``held_out``, ``lang_pred``,
    ``score``, ``ambiguous``, ``foreign``.  Rows that repeat a text get the same
    answer.  Further columns are ignored; an empty table gives an empty result.
    """
    held = F.coalesce(held_out(F.col("doc_id")), F.lit(False))
    model = train(documents.where(~held).select("lang", "text"))
    return identify(documents.select("doc_id", "text", held.alias("held_out")), model, ["doc_id", "held_out"])


def keep_identified(documents: DataFrame) -> DataFrame:
    """The document rows in a language that some documents are labelled with, with all their columns.

    Texts without a letter go, as do random letters and texts in other languages
    (from ``FEWEST_GRAMS`` n-grams on).  Ambiguous texts stay: their language is
    doubtful, not their worth.  Where no document is labelled, no language can
    be learned, and every text with a letter stays.  Null texts go, repeated rows
    stay or go together, and an empty table gives an empty one.
    """
    held = F.coalesce(held_out(F.col("doc_id")), F.lit(False))
    model = train(documents.where(~held).select("lang", "text"))
    if not model.languages:
        return documents.where(F.col("text").rlike(r"\p{L}"))
    rows = documents.select(F.struct("*").alias("row"), "text")
    return identify(rows, model, ["row"]).where((F.col("lang_pred") != UNKNOWN) & ~F.col("foreign")).select("row.*")
