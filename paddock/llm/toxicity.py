"""Toxicity scores from a weighted finite-state pattern grammar.

A text is read clause by clause.  A lexicon turns words into tags: insult (with
a weight), threat, target (someone addressed), negation, reported speech.  One
small transducer each for targets, negations and reports marks the insults and
threats that they act on.  Composed into a single machine they read a clause
once and write its weighted matches: plain, aimed at a target, negated, or
reported.  The score comes from the matches of whole clauses, so "she said you
are not an idiot" counts for less than "you idiot".

Insults are a seed list plus word stems learned from labelled documents.  How
much each kind of match counts is fitted on labelled documents too, held close
to the defaults where they say little.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from paddock.llm.langid import held_out

# Labelled texts that the lexicon and the match weights are learned from, drawn by a hash of the text.
TRAINING_ROWS = 12_000
THRESHOLD = 0.3

# Words of four languages (English, German, French, Spanish) that the grammar starts from.
INSULTS = ("idiot idiots moron morons stupid dumb loser losers scum trash worthless pathetic disgusting clown "
           "dummkopf trottel abschaum versager wertlos connard crétin débile minable ordure "
           "imbécil estúpido estúpida basura inútil").split()
THREATS = ("kill hurt destroy beat stab strangle umbringen töten verprügeln tuer frapper détruire "
           "matar golpear destruir").split()
TARGETS = "you your yours u dich dir dein deine euch tu te toi ton ta vous votre tú ti usted ustedes vosotros".split()
NEGATIONS = "not no never isn't aren't don't nicht kein keine nie ne pas jamais nunca jamás tampoco".split()
REPORTS = ("said says claimed claims quoted wrote called sagte behauptete schrieb dit disait écrit "
           "dijo dice escribió").split()

_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
_CLAUSE_END = re.compile(r"[.!?;:\n]")
# Tags further apart than this many words don't act on each other.
REACH = 4
SEED_WEIGHT = 3.0
KINDS = ("plain", "aimed", "negated", "reported")
DEFAULT_FACTORS = (1.0, 1.5, 0.3, 0.5)
_MEMO_WORDS = 500_000


@dataclass
class Lexicon:
    """Tags and weights of words.

    ``stems`` maps word beginnings to weights, a whole word ending in ``$``.  A
    word takes the weight of the longest one that it starts with.
    """

    stems: dict[str, float] = field(default_factory=dict)
    _memo: dict[str, tuple[str, float]] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        self.fixed = {w: (tag, SEED_WEIGHT) for tag, words in (
            ("insult", INSULTS), ("threat", THREATS), ("target", TARGETS), ("negation", NEGATIONS),
            ("report", REPORTS)) for w in words}
        self.longest = max(map(len, self.stems), default=0)

    def tag(self, word: str) -> tuple[str, float]:
        found = self._memo.get(word)
        if found is None:
            if len(self._memo) > _MEMO_WORDS:
                self._memo.clear()
            found = self._memo[word] = self._look_up(word)
        return found

    def _look_up(self, word: str) -> tuple[str, float]:
        whole = word + "$"
        for n in range(min(len(whole), self.longest), 2, -1):
            weight = self.stems.get(whole[:n])
            if weight is not None:
                return ("insult", weight) if weight > 0 else ("", 0.0)
        return self.fixed.get(word, ("", 0.0))


# What the transducers read and write: a tag, and behind an insult or threat the marks it has got.
MARKS = ("aimed", "negated", "reported")
SYMBOLS = [("",), ("target",), ("negation",), ("report",)] + [
    (tag, *marks) for tag in ("insult", "threat") for n in range(len(MARKS) + 1) for marks in combinations(MARKS, n)]
Symbol = tuple[str, ...]


@dataclass(frozen=True)
class Transducer:
    """Rewrites symbols one by one, from state 0: ``arcs[state][symbol]`` is the next state and the symbol written."""

    arcs: list[dict[Symbol, tuple[int, Symbol]]]

    def run(self, symbols: list[Symbol]) -> list[Symbol]:
        state, out = 0, []
        for symbol in symbols:
            state, written = self.arcs[state][symbol]
            out.append(written)
        return out

    def then(self, other: Transducer) -> Transducer:
        """One machine that does what ``other`` does to this one's output."""
        numbers, arcs = {(0, 0): 0}, []
        for mine, its in (pairs := [(0, 0)]):  # grows while new pairs of states are found
            row = {}
            for symbol, (next_mine, between) in self.arcs[mine].items():
                next_its, written = other.arcs[its][between]
                pair = (next_mine, next_its)
                if pair not in numbers:
                    numbers[pair] = len(pairs)
                    pairs.append(pair)
                row[symbol] = (numbers[pair], written)
            arcs.append(row)
        return Transducer(arcs)


def marker(trigger: str, mark: str, reach: int | None = REACH) -> Transducer:
    """Marks insults and threats up to ``reach`` words after ``trigger``, or all later ones.

    The state is the number of words that the trigger still reaches.
    """
    def arc(left: int, symbol: Symbol) -> tuple[int, Symbol]:
        after = (reach or 1) if symbol[0] == trigger else left if reach is None else max(left - 1, 0)
        if left and symbol[0] in ("insult", "threat"):
            symbol = (symbol[0], *(m for m in MARKS if m == mark or m in symbol))
        return after, symbol

    return Transducer([{symbol: arc(left, symbol) for symbol in SYMBOLS} for left in range((reach or 1) + 1)])


AIMED = marker("target", "aimed")
GRAMMAR = AIMED.then(marker("negation", "negated")).then(marker("report", "reported", reach=None))


def clause_matches(tags: list[tuple[str, float]]) -> Iterator[tuple[str, float]]:
    """(kind, weight) of every insult, and of every threat with a target, in one clause.

    A target may also follow its insult ("idiots like you"), so targets are read
    backwards first.
    """
    backwards = AIMED.run([(tag,) for tag, _ in reversed(tags)])
    for symbol, (_, weight) in zip(GRAMMAR.run(backwards[::-1]), tags):
        if symbol[0] == "insult" or symbol[0] == "threat" and "aimed" in symbol:
            yield next((k for k in ("negated", "reported", "aimed") if k in symbol), "plain"), weight


def match_features(text: str | None, lexicon: Lexicon) -> np.ndarray:
    """For each kind of match, the logarithm of one plus the text's summed weights."""
    sums = dict.fromkeys(KINDS, 0.0)
    text = (text or "").lower()
    words = set(_WORD.findall(text))
    if any(lexicon.tag(w)[0] in ("insult", "threat") for w in words):
        for clause in _CLAUSE_END.split(text):
            tags = [lexicon.tag(w) for w in _WORD.findall(clause)]
            if not any(tag in ("insult", "threat") for tag, _ in tags):
                continue
            for kind, weight in clause_matches(tags):
                sums[kind] += weight
    return np.log1p([sums[k] for k in KINDS])


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    factors: np.ndarray
    bias: float

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(features @ self.factors + self.bias)))


def learn_stems(texts: DataFrame, least: int = 12, most: int = 20_000) -> dict[str, float]:
    """Word beginnings that mark toxic texts, with their log-odds.

    ``texts`` has ``text`` and ``toxic``.  A longer beginning is listed only
    where its odds differ clearly from those of the listed one it extends, so
    harmless words under an insulting stem get an entry of their own.  Where one
    longer beginning accounts for a shorter one, only the longer is listed.  At most
    ``most`` beginnings, the strongest, reach the driver.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0)))
    totals = texts.agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")).first()
    if not totals["toxic"] or not totals["clean"]:
        return {}
    per_word = (texts.select("toxic", F.explode(words).alias("word")).groupBy("word")
                .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")))
    whole = F.concat("word", F.lit("$"))
    lengths = F.sequence(F.lit(3), F.least(F.length(whole), F.lit(12)))
    starts = F.array_distinct(F.concat(F.transform(lengths, lambda n: F.substring(whole, F.lit(1), n)), F.array(whole)))
    prior = float(np.log(totals["clean"] / totals["toxic"]))
    odds = F.log((F.col("toxic") + 0.5) / (F.col("clean") + 0.5)) + F.lit(prior)
    table = (per_word.where(F.length("word") >= 2).select(F.explode(starts).alias("start"), "toxic", "clean")
             .groupBy("start").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
             .where(F.col("toxic") + F.col("clean") >= least).withColumn("odds", odds)
             .where("toxic >= 4 and odds > 1.0")
             .orderBy(F.desc("odds"), "start").limit(most).toPandas())
    seen = dict(zip(table["start"], table["toxic"]))
    longer: dict[str, int] = {}  # the most that a beginning one letter longer accounts for
    for start, n in seen.items():
        longer[start[:-1]] = max(n, longer.get(start[:-1], 0))
    stems: dict[str, float] = {}
    for start, weight in sorted(zip(table["start"], table["odds"]), key=lambda x: (len(x[0]), x[0])):
        if longer.get(start, 0) >= 0.95 * seen[start]:
            continue
        above = next((stems[start[:n]] for n in range(len(start) - 1, 2, -1) if start[:n] in stems), 0.0)
        if weight > 2.5 and weight > above + 1.0 or above and weight < above - 2.0:
            stems[start] = float(weight) if weight > 1.5 else 0.0
    return stems


def fit_factors(features: np.ndarray, toxic: np.ndarray, rounds: int = 30) -> tuple[np.ndarray, float]:
    """Logistic regression pulled towards the default factors, by Newton steps."""
    start = np.append(np.array(DEFAULT_FACTORS) * 2.0, -3.0)
    x, w, pull = np.column_stack([features, np.ones(len(features))]), start.copy(), np.array([2.0] * 4 + [0.01])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-x @ w))
        gradient = x.T @ (p - toxic) + pull * (w - start)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(pull), gradient)
        w -= np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return w[:-1], float(w[-1])


def train(texts: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn from about ``rows`` of the texts that have a label ``toxic`` of 0 or 1.

    The same texts teach the lexicon and how much each kind of match counts;
    the pull towards the default factors keeps the second from trusting the
    first too much.  Without labels of both kinds the seed words and default factors stand.
    """
    known = texts.where(F.col("toxic").isin(0, 1) & F.col("text").isNotNull()).select("text", "toxic")
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 20))
    sample = known.where(place < int(min(1.0, rows / max(1, known.count())) * (1 << 20)) + 1)
    lexicon = Lexicon(learn_stems(sample))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            found = np.array([match_features(t, lexicon) for t in b["text"]]).reshape(-1, len(KINDS))
            yield pd.DataFrame(found, columns=KINDS).assign(toxic=b["toxic"].to_numpy())

    table = sample.mapInPandas(measure, ", ".join(f"{k} double" for k in KINDS) + ", toxic int").toPandas()
    factors, bias = fit_factors(table[list(KINDS)].to_numpy(), table["toxic"].to_numpy(float))
    return ToxicityModel(lexicon, factors, bias)


def score_texts(documents: DataFrame, model: ToxicityModel, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of every row, with the text's ``score``; a null text scores like an empty one."""

    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            found = np.array([match_features(t, model.lexicon) for t in batch]).reshape(-1, len(KINDS))
            yield pd.Series(model.score(found))

    return documents.select(*keep, F.pandas_udf(score, "double")("text").alias("score"))


def score_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Learn from the labelled documents that aren't held out, and score all of them.

    One row per document row: ``doc_id``, ``held_out``, ``score``,
    ``predicted``.  Of several labels for a document the highest counts.  Null
    texts score like empty ones and repeated texts alike.  Other columns are
    ignored; an empty table gives an empty result.
    """
    held = F.coalesce(held_out(F.col("doc_id")), F.lit(False))
    rows = documents.select("doc_id", "text", held.alias("held_out"))
    marks = labels.where(~held & F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    model = train(rows.where(~F.col("held_out")).join(marks, "doc_id").select("text", "toxic"))
    return score_texts(rows, model, ["doc_id", "held_out"]).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int"))
