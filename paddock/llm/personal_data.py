"""Personal data in texts: pattern matches kept by rule, and further ones chosen by boosted trees.

Emails, IP addresses, payment cards and phone numbers that pass their rules are
always reported.  High-recall generators propose further, overlapping
candidates: number groups that may be phone numbers without a country code, and
addresses with a spelled-out ``at`` or ``dot``.  They also match inside the
emails and phone numbers found by rule, without the mark that the rule goes by.
Those are the known examples: gradient-boosted trees learn their format and the
words around them, against all other candidates.  As some of the others are
right too, scores are calibrated by those of known examples kept back.

Everything is DataFrame functions and Spark ML.  Offsets count code points.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window, functions as F

from paddock.llm.tables import Work, let

KINDS = ("email", "ip", "card", "phone")
# Possessive quantifiers and the look-behind give the leftmost matches of the plain
# patterns without trying every start inside a long run.
_RUN = "A-Za-z0-9._%+-"
BASE = {
    "email": rf"(?:(?<![{_RUN}])|\G)[{_RUN}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Cheap tests that a text must pass before a pattern is tried on it.
HINTS = {"email": "@", "ip": ".", "phone": "+"}
_HOST = "[A-Za-z0-9-]{1,63}+"
GENERATORS = {
    "email": rf"(?i)(?<![{_RUN}])[{_RUN}]{{1,64}}+(?:(?:@| ?[(\[]at[)\]] ?){_HOST}(?:(?:\.| ?[(\[]dot[)\]] ?| dot ){_HOST}){{1,5}}+"
             rf"| at {_HOST}(?: dot {_HOST}){{1,5}}+)",
    "phone": r"(?<![0-9+.])(?:\([0-9]{2,5}\)[ ./-]?|[0-9]{2,5}[ ./-])[0-9]{2,8}(?:[ ./-][0-9]{2,8}){0,4}+(?![0-9])",
}
# Cheap tests that a text must pass before a generator is tried on it.
GENERATOR_HINTS = {"email": r"(?i)@|[(\[]at[)\]]| at [A-Za-z0-9-]+ dot ", "phone": r"[0-9][ )./-][0-9 ./-]"}
CONTEXT = 24
PIECE = 256
# What is known of a match: its place, text and surroundings, its kind's number, and whether its rule holds.
_MATCHES = "array<struct<start:int,end:int,value:string,before:string,after:string,kind:int,valid:boolean>>"
CONTEXT_WORDS = {
    "email": "mail|contact|write|kontakt|courriel|correo",
    "phone": "phone|tel|call|mobile|fax|anruf|appel|llam",
}
FEATURES = ("is_phone", "digits", "different", "groups", "first_group", "last_group", "dots", "slashes", "labels", "last_label", "hinted",
            "before_letter")


def running_sums(sizes: Column) -> Column:
    """The running sums of an array, in time that hardly grows faster than its length.

    Adding to an array copies it, so sums are made in pieces of ``PIECE``, which
    are then raised by the totals of those before them.
    """
    none = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("out"))

    def short(values: Column) -> Column:
        return F.aggregate(values, none, lambda s, x: F.struct((s["at"] + x).alias("at"), F.concat(s["out"], F.array(s["at"] + x)).alias("out")),
                           lambda s: s["out"])

    def last(piece: Column) -> Column:
        return F.get(piece, F.size(piece) - 1)

    def raised(pieces: Column) -> Column:
        return F.flatten(F.zip_with(pieces, short(F.transform(pieces, last)), lambda p, total: let(
            total - last(p), lambda before: F.transform(p, lambda x: x + before))))

    def pieces(values: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(PIECE))
        return F.transform(starts, lambda i: short(F.slice(values, i, F.lit(PIECE))))

    return let(let(sizes, pieces), raised)


def spans(text: Column, pattern: str) -> Column:
    """Every match of ``pattern`` in order: array of (start, end, value, before, after), in code points.

    Matches and the pieces between them alternate, so running lengths give the
    offsets.  ``before`` and ``after`` are the text next to the match, taken from
    the pieces and the neighbouring matches rather than from the whole text.
    """

    def placed(found: Column, gaps: Column, ends: Column) -> Column:
        def span(value: Column, i: Column) -> Column:
            before = F.right(F.concat(F.coalesce(F.get(found, i - 1), F.lit("")), F.get(gaps, i)), F.lit(CONTEXT))
            after = F.left(F.concat(F.get(gaps, i + 1), F.coalesce(F.get(found, i + 1), F.lit(""))), F.lit(1))
            end = F.get(ends, i)
            return F.struct((end - F.length(value)).alias("start"), end.alias("end"), value.alias("value"), before.alias("before"), after.alias("after"))
        return F.transform(found, span)

    def offsets(found: Column) -> Column:
        none = F.array().cast("array<struct<start:int,end:int,value:string,before:string,after:string>>")
        return F.when(F.size(found) > 0, let(F.split(text, pattern, -1), lambda gaps: let(
            running_sums(F.zip_with(found, F.slice(gaps, F.lit(1), F.size(found)), lambda v, g: F.length(v) + F.length(g))),
            lambda ends: placed(found, gaps, ends)))).otherwise(none)

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), offsets)


def digits_of(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes(kind: str, value: Column) -> Column:
    """Whether a base match of ``kind`` is valid."""
    digits = digits_of(value)
    if kind == "ip":
        short = F.transform(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+(?=.)", ""))
        return F.forall(short, lambda p: (F.length(p) <= 3) & (F.lpad(p, 3, "0") <= "255"))
    if kind == "card":
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _candidates(text: Column, pattern: str, kind: str, valid: Callable[[Column], Column]) -> Column:
    return F.transform(spans(text, pattern), lambda s: F.struct(
        *[s[c].alias(c) for c in ("start", "end", "value", "before", "after")],
        F.lit(KINDS.index(kind)).alias("kind"), valid(s["value"]).alias("valid")))


def base_matches(text: Column) -> Column:
    """All matches of the base patterns, valid or not."""
    none = F.array().cast(_MATCHES)
    found = {k: _candidates(text, BASE[k], k, lambda value, k=k: passes(k, value)) for k in KINDS}
    return F.concat(*[F.when(F.contains(text, F.lit(HINTS[k])), c).otherwise(none) if k in HINTS else c
                      for k, c in found.items()])


def generated(text: Column) -> Column:
    """Candidates of the generators, in the form of :func:`base_matches` and not valid by rule."""
    none = F.array().cast(_MATCHES)
    return F.concat(*[F.when(text.rlike(GENERATOR_HINTS[kind]), _candidates(text, pattern, kind, lambda value: F.lit(False))).otherwise(none)
                      for kind, pattern in GENERATORS.items()])


def features(rows: DataFrame) -> DataFrame:
    """Numbers that describe a candidate's format and surroundings (``value``, ``kind``, ``before``, ``after``).

    Spelled-out marks count as the marks themselves and a leading zero is left
    out, so a candidate looks the same whether or not a rule could find it.
    """
    kind = F.col("kind")
    phone = kind == KINDS.index("phone")
    plain = F.regexp_replace(F.regexp_replace("value", r"(?i) ?[(\[]at[)\]] ?| at ", "@"), r"(?i) ?[(\[]dot[)\]] ?| dot ", ".")
    plain = F.when(phone, F.regexp_replace("value", r"^\(?0?", "")).otherwise(plain)
    groups = F.filter(F.split(plain, "[^0-9]+"), lambda g: g != "")
    labels = F.split(F.substring_index(plain, "@", -1), r"\.")
    hinted = F.lit(False)
    for k, words in CONTEXT_WORDS.items():
        hinted = hinted | (kind == KINDS.index(k)) & F.lower("before").rlike(words)
    made = {
        "is_phone": phone, "digits": F.length(digits_of(plain)),
        "different": F.size(F.array_distinct(F.split(digits_of(plain), ""))),
        "groups": F.size(groups), "first_group": F.length(F.get(groups, F.lit(0))),
        "last_group": F.length(F.get(groups, F.size(groups) - 1)),
        "dots": phone & F.contains(plain, F.lit(".")), "slashes": F.contains(plain, F.lit("/")),
        "labels": F.when(~phone, F.size(labels)), "last_label": F.when(~phone, F.length(F.get(labels, F.size(labels) - 1))),
        "hinted": hinted, "before_letter": F.col("after").rlike(r"^[\p{L}=_\"]")}
    return rows.withColumns({k: F.coalesce(c.cast("double"), F.lit(0.0)) for k, c in made.items()})


def place_candidates(rows: DataFrame) -> DataFrame:
    """The generators' candidates in ``rows`` (``row``, ``found``), with where they stand to the spans found by rule.

    ``known`` ones overlap a span of their own kind, ``free`` ones overlap none.
    """
    # By start, the last end so far and the next start are enough to tell, in one pass each way.
    earlier = Window.partitionBy("row").orderBy("start").rangeBetween(Window.unboundedPreceding, 0)
    later = Window.partitionBy("row").orderBy(F.desc("start")).rangeBetween(Window.unboundedPreceding, 0)
    crossed = (F.col("reached.end") > F.col("start"), F.col("next.start") < F.col("end"))
    known = [F.coalesce(c & (F.col(f"{side}.kind") == F.col("kind")), F.lit(False)) for c, side in zip(crossed, ("reached", "next"))]
    return (rows.where(F.exists("found", lambda s: ~s["valid"])).select("row", F.explode("found").alias("s")).select("row", "s.*")
            .withColumn("reached", F.max(F.when(F.col("valid"), F.struct("end", "kind"))).over(earlier))
            .withColumn("next", F.min(F.when(F.col("valid"), F.struct("start", "kind"))).over(later))
            .where("not valid").withColumn("known", known[0] | known[1])
            .withColumn("free", ~F.coalesce(crossed[0], F.lit(False)) & ~F.coalesce(crossed[1], F.lit(False)))
            .drop("reached", "next"))


@dataclass(frozen=True)
class SpanModel:
    """``trees`` is None where there was nothing to learn; then no candidate is added."""

    trees: GBTClassificationModel | None
    threshold: float = 1.0


def _vectors(rows: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows)


def _trees(examples: DataFrame) -> GBTClassificationModel | None:
    """Trees learned from ``examples``, or None if they are all known ones or all others."""
    if examples.select("label").distinct().count() < 2:
        return None
    return GBTClassifier(maxIter=8, maxDepth=4, seed=5, weightCol="weight").fit(examples)


def train(candidates: DataFrame, work: Work) -> SpanModel:
    """Boosted trees that tell known candidates from the others, learned from all of them.

    Candidates with equal features are one example, weighted by their number.
    The others hold right ones too, so the trees' score is the chance of being
    right times the share of right ones that are known.  That share is the mean
    score of the known ones, each scored by trees that learned from the half of
    the values without its own, and a candidate is right if its score is at
    least half of it.
    """
    half = F.pmod(F.xxhash64("value"), F.lit(2)).alias("half")
    counted = (features(candidates).groupBy(*FEATURES, F.col("known").cast("double").alias("label"), half)
               .agg(F.count(F.lit(1)).cast("double").alias("weight")).orderBy(*FEATURES, "label", "half"))
    examples = _vectors(work.keep(counted, "examples"))
    trees = _trees(examples)
    if trees is None:
        return SpanModel(None)
    total = weight = 0.0
    for i in range(2):
        others = _trees(examples.where(F.col("half") != i))
        if others is not None:
            known = others.transform(examples.where((F.col("half") == i) & (F.col("label") == 1)))
            score = vector_to_array("probability")[1]
            found = known.agg(F.sum(score * F.col("weight")).alias("score"), F.sum("weight").alias("weight")).first()
            total, weight = total + (found["score"] or 0.0), weight + (found["weight"] or 0.0)
    return SpanModel(trees, (total / weight if weight else 1.0) / 2)


def _count(found: str, kind: int) -> Column:
    return F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("long")


def joined(found: Column) -> Column:
    """``kind:start:end`` of each span by start and then kind, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    order = F.array_sort(F.transform(found, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"))))
    return F.array_join(F.transform(order, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def find_personal_data(documents: DataFrame) -> DataFrame:
    """One row per document row: counts by kind and the spans found.

    ``base_sha256`` is the hash of the spans that passed their rules; ``spans``
    lists those and the ones the trees added, which never overlap them.  A null
    text counts as empty.  Rows that repeat a text get the same spans.  Other
    columns are ignored; an empty table gives an empty result.
    """
    work = Work(documents.sparkSession, "personal_data")
    text = F.coalesce(F.col("text"), F.lit(""))
    valid = F.filter(base_matches(text), lambda s: s["valid"])
    rows = work.keep(documents.select("doc_id", F.concat(valid, generated(text)).alias("found"))
                     .withColumn("row", F.monotonically_increasing_id()), "matches")
    candidates = work.keep(place_candidates(rows), "candidates")
    model = train(candidates, work)
    rows = rows.withColumn("base", F.filter("found", lambda s: s["valid"]))
    if model.trees is None:
        rows = rows.withColumn("added", F.filter("found", lambda s: F.lit(False)))
    else:
        chosen = (model.trees.transform(_vectors(features(candidates.where("free"))))
                  .where(vector_to_array("probability")[1] >= model.threshold)
                  .groupBy("row").agg(F.collect_set(F.struct("start", "end", "value", "before", "after", "kind", "valid")).alias("added")))
        rows = rows.join(chosen, "row", "left")
    return rows.select(
        "doc_id", *[_count("base", i).alias(f"n_{k}") for i, k in enumerate(KINDS)],
        F.sha2(joined(F.col("base")), 256).alias("base_sha256"),
        joined(F.when(F.col("added").isNull(), F.col("base")).otherwise(F.concat("base", "added"))).alias("spans"))
