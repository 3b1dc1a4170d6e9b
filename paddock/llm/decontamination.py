"""Benchmark decontamination by canonical templates.

Texts are turned into templates: numbers, names, and units after a number
become typed placeholders, so a question whose figures or people were changed
still has the template it was made from.  Five-word template windows of every
text are hashed and joined with those of the benchmark (shorter windows for
shorter items).  Names are read in three ways, as a sentence's first word may be
one and a lower-case copy shows none.  Where enough of an
item's windows are found, its slots are checked: a value that the item repeats
must be repeated by the text at the same places.

Everything is DataFrame functions.  Documents are never shuffled; only windows
that match the benchmark leave their task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from paddock.functions.joins import broadcast_if_small
from paddock.llm.tables import Work, let

WINDOW = 5
# Share of an item's windows that a text must hold.
CONTAINED = 0.8
# A window with fewer literal words than this says little, and is left out where an item has others.
LITERALS = 2

UNITS = ("mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres "
         "mg g kg lb lbs oz gram grams kilogram kilograms pound pounds ounce ounces ton tons "
         "ml l liter liters litre litres gallon gallons cup cups "
         "s sec second seconds min minute minutes h hour hours day days week weeks month months year years "
         "mph kph percent dollar dollars euro euros cent cents degree degrees").split()

# Marks in front of slot values; private-use characters, so no text word starts with one.
NAME, NUMBER, UNIT = "\ue000", "\ue001", "\ue002"
# A capitalised word that starts a sentence: a name or not.
FIRST = "\ue003"
# What is read as a name: nothing, names inside sentences, and first words too.
READINGS = ((), (NAME,), (NAME, FIRST))


# Everything but letters, digits, marks and slot marks; the ASCII part first, as it is the common one.
SEPARATORS = rf"[\x00-/:-@\[-`{{-\x7f\p{{IsPunctuation}}\p{{IsWhite_Space}}]+"


def tokens(text: Column) -> Column:
    """The text's words in order, lower case, each slot value behind its type's mark.

    A name is a capitalised word inside a sentence; a sentence's first word gets
    its own mark.  ``1,250.5`` is one number.
    """
    text = F.coalesce(text, F.lit(""))
    # Each pattern starts with the one character that it needs, which keeps the scan short.
    named = F.regexp_replace(text, r" (?<=[\p{L}\p{N},;:] )(?=\p{Lu}\p{Ll}{2})", f" {NAME}")
    named = F.regexp_replace(named, rf"(?=\p{{Lu}}\p{{Ll}}{{2}})(?<![\p{{L}}\p{{N}}{NAME}])", FIRST)
    joined = F.regexp_replace(named, r"[.,](?<=[0-9][.,])(?=[0-9])", "")
    numbered = F.regexp_replace(joined, r"(?<![\p{L}\p{N}])(?=[0-9])", NUMBER)
    united = F.regexp_replace(numbered, rf"(?i)(?<=[0-9]) ?(?=(?:{'|'.join(UNITS)})(?![\p{{L}}\p{{N}}]))", f" {UNIT}")
    marked = F.when(text.rlike("[0-9]"), united).otherwise(named)
    return F.array_remove(F.split(F.lower(marked), SEPARATORS), "")


def is_slot(token: Column, names: tuple[str, ...] = (NAME,)) -> Column:
    return F.substring(token, 1, 1).isin(NUMBER, UNIT, *names)


def n_literal(words: Column, names: tuple[str, ...]) -> Column:
    return F.size(F.filter(words, lambda t: ~is_slot(t, names)))


def bare(token: Column) -> Column:
    """The token without its mark."""
    return F.ltrim(token, F.lit(NAME + NUMBER + UNIT + FIRST))


def windows(words: Column, names: tuple[str, ...], length: int = WINDOW) -> Column:
    """A hash for each run of ``length`` template words, where the marks ``names`` are read as names."""
    def cut(hashes: Column) -> Column:
        runs = F.transform(hashes, lambda first, at: F.xxhash64(first, *[F.get(hashes, at + i) for i in range(1, length)]))
        return F.slice(runs, F.lit(1), F.greatest(F.size(hashes) - length + 1, F.lit(0)))

    template = F.transform(words, lambda t: F.xxhash64(F.when(is_slot(t, names), F.translate(F.substring(t, 1, 1), FIRST, NAME))
                                                       .otherwise(bare(t))))
    return let(template, cut)


def item_windows(benchmark: DataFrame) -> DataFrame:
    """The windows of every benchmark item with words, one row per reading.

    ``part`` names the place's template, ``window`` is its hash in one reading,
    ``n_windows`` counts the item's distinct parts and ``length`` is that of its
    windows.  A reading with few literal words is left out, except where the
    item has no better one; of a short item then only its literal words count.
    """
    cut = benchmark.select("item_id", tokens(F.col("text")).alias("words")).where(F.size("words") > 0)
    cut = cut.withColumn("length", F.least(F.size("words"), F.lit(WINDOW)))

    def by_length(names: tuple[str, ...]) -> Column:
        return F.coalesce(*[F.when(F.col("length") == n, windows(F.col("words"), names, n)) for n in range(1, WINDOW + 1)])

    rows = cut.select("item_id", "words", "length", F.posexplode(F.arrays_zip(*[by_length(n).alias(f"r{i}") for i, n in enumerate(READINGS)]))
                      .alias("item_at", "hashes"))
    run = F.slice("words", F.col("item_at") + 1, F.col("length"))
    read = F.array(*[F.struct(F.col("hashes")[f"r{i}"].alias("window"), F.lit(i).alias("reading"),
                              n_literal(run, n).alias("literal")) for i, n in enumerate(READINGS)])
    rows = rows.select("item_id", "length", "item_at", F.col("hashes")["r1"].alias("part"), F.explode(read).alias("read"))
    rows = rows.select("item_id", "length", "item_at", "part", "read.*")
    item = Window.partitionBy("item_id")
    telling = F.col("literal") >= LITERALS
    rows = (rows.withColumn("part_telling", F.max((F.col("reading") == 1) & telling).over(Window.partitionBy("item_id", "part")))
            .withColumn("any_telling", F.max("part_telling").over(item))
            .where(F.when(F.col("any_telling"), F.col("part_telling") & telling)
                   .otherwise((F.col("length") == WINDOW) | (F.col("reading") == 0))))
    first = rows.groupBy("item_id", "length", "part", "window").agg(F.min("item_at").alias("item_at"))
    return first.withColumn("n_windows", F.size(F.collect_set("part").over(item)))


def find_matches(documents: DataFrame, benchmark: DataFrame, contained: float = CONTAINED) -> DataFrame:
    """(doc_id, item_id) pairs where the document holds the item's template with consistent slots.

    ``share`` is the found share of the item's windows and ``slots_changed``
    tells a re-parameterised copy from a literal one.  Null and empty texts
    match nothing.  Repeated document rows count once; items with equal texts
    each match.  An empty benchmark or an empty table gives no pairs.  Other
    columns are ignored.
    """
    work = Work(documents.sparkSession, "decontaminate")
    items = work.keep(item_windows(benchmark.select("item_id", "text")), "item_windows")
    docs = documents.select("doc_id", "text")
    lengths = {WINDOW} | {row["length"] for row in items.select("length").distinct().collect()}  # at most five
    cuts = F.array(*[windows(F.col("words"), names, n) for n in sorted(lengths) for names in READINGS])
    found = (docs.select("doc_id", tokens(F.col("text")).alias("words")).select("doc_id", F.explode(cuts).alias("cut"))
             .select("doc_id", F.posexplode("cut").alias("doc_at", "window"))
             .join(broadcast_if_small(items), "window"))
    # An alignment is the distance between an item's place and the text's.
    hits = work.keep(found.groupBy("doc_id", "item_id", "n_windows", (F.col("doc_at") - F.col("item_at")).alias("shift"))
                     .agg(F.collect_set("part").alias("windows")), "hits")
    pairs = (hits.groupBy("doc_id", "item_id", "n_windows")
             .agg(F.size(F.array_distinct(F.flatten(F.collect_list("windows")))).alias("n_found"),
                  F.max_by("shift", F.struct(F.size("windows"), -F.col("shift"))).alias("shift"))
             .withColumn("share", F.col("n_found") / F.col("n_windows")).where(F.col("share") >= contained))
    pairs = work.keep(pairs.select("doc_id", "item_id", "share", "shift"), "pairs")

    slots = (benchmark.select("item_id", F.posexplode(tokens(F.col("text"))).alias("at", "value"))
             .where(is_slot(F.col("value"), (NAME, FIRST))))
    wanted = pairs.join(broadcast_if_small(slots), "item_id").select("doc_id", "item_id", "shift", "at", "value")
    texts = docs.join(broadcast_if_small(pairs.select("doc_id").distinct()), "doc_id", "left_semi") \
        .select("doc_id", tokens(F.col("text")).alias("words"))
    place = F.col("at") + F.col("shift") + 1

    def kind(token: str) -> Column:
        return F.translate(F.substring(token, 1, 1), FIRST, NAME)

    filled = (wanted.join(texts, "doc_id")
              .where((place >= 1) & (place <= F.size("words")))
              .select("doc_id", "item_id", "value", F.element_at("words", place.cast("int")).alias("own"))
              .withColumns({"kind": kind("value"), "sure": F.substring("value", 1, 1) != FIRST})
              .where(kind("own") == F.col("kind"))
              .select("doc_id", "item_id", "kind", "sure", bare(F.col("value")).alias("value"), bare(F.col("own")).alias("own")))
    # A value that only starts sentences may be no name, and then needn't be the same everywhere.
    judged = (filled.groupBy("doc_id", "item_id", "kind", "value")
              .agg(((F.min("own") == F.max("own")) | ~F.max("sure")).alias("same"),
                   ((F.min("own") != F.col("value")) | (F.max("own") != F.col("value"))).alias("changed"))
              .groupBy("doc_id", "item_id")
              .agg(F.min("same").alias("consistent"), F.max("changed").alias("slots_changed")))
    return (pairs.join(judged, ["doc_id", "item_id"], "left")
            .where(F.coalesce("consistent", F.lit(True)))
            .select("doc_id", "item_id", "share", F.coalesce("slots_changed", F.lit(False)).alias("slots_changed")))


def remove_matches(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The document rows that hold no benchmark item, with all their columns.  Rows without an id stay."""
    tainted = find_matches(documents, benchmark).select("doc_id").distinct()
    return documents.join(broadcast_if_small(tainted), "doc_id", "left_anti").select(documents.columns)
