"""Near-duplicate documents by HyperMinHash sketches, confirmed on whole shingle sets.

1. Every text becomes a set of hashed word shingles and a sketch: for each of
   ``BANDS * ROWS`` hash functions the smallest value, stored as its number of
   leading zeros and ten mantissa bits.  Equal sets are one class from here on.
2. Bands of registers are hashed into buckets.  Each bucket links its members
   to one of them, and the sketches' agreement, corrected for registers that
   agree by chance, drops links between texts that are far apart.  What stays
   connected is a group of candidates.
3. Groups are cut into blocks, and whole shingle sets are compared inside them.
   A block also holds a few members of its whole group, so large groups of
   copies join up without comparing everyone with everyone.  Members that are
   still apart are then compared with the whole group, block by block, so no
   link between two components is missed.
4. The confirmed links' connected components are the result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from paddock.functions.joins import broadcast_if_small
from paddock.llm.cells import per_cell
from paddock.llm.graph import connected_components
from paddock.llm.tables import Work

SIMILARITY = 80  # percent
BANDS, ROWS = 30, 5
MANTISSA_BITS = 10
# Chance that two registers of unrelated sets agree, for ten mantissa bits.
CHANCE = 0.18 / (1 << MANTISSA_BITS)
# Estimates of similar pairs lie far above this.
FAR_APART = 0.45
BLOCK_ROWS, BLOCK_SHINGLES = 96, 4_000_000
HUBS = 4

_PIECE = 1 << 20
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_rng = np.random.default_rng(2024)
# A random value for every byte, capital letters sharing those of small ones.
_VALUES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
_VALUES[ord("A"):ord("Z") + 1] = _VALUES[ord("a"):ord("z") + 1]
_VALUES[_SPACE] = 0
_BASE = np.uint64(0x9E3779B97F4A7C15)
_FACTORS = _rng.integers(0, 1 << 63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash for each word between ASCII white space, A-Z counting as a-z."""
    out, at = [], 0
    while at < len(text):
        end = at + _PIECE
        while end < len(text) and not _SPACE[text[end]]:
            end += 1
        data = np.frombuffer(text, np.uint8, min(end, len(text)) - at, at)
        at = end
        space = _SPACE[data]
        starts = np.flatnonzero(~space & np.append(True, space[:-1]))
        if len(starts):
            place = np.arange(len(data)) - np.repeat(np.append(0, starts), np.diff(np.append(np.append(0, starts), len(data))))
            powers = np.multiply.accumulate(np.full(int(place.max()) + 1, _BASE))
            out.append(_mix(np.add.reduceat(_VALUES[data] * powers[place], starts)))
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def shingles(text: str | None, words: int) -> np.ndarray:
    """The sorted distinct hashes of the text's runs of ``words`` words; a shorter text is one run."""
    w = word_hashes((text or "").encode())
    if not len(w):
        return w
    size = min(words, len(w))
    h = np.full(len(w) - size + 1, np.uint64(size))
    for i in range(size):
        h = h * _BASE + w[i:len(w) - size + 1 + i]
    return np.unique(_mix(h))


def sketch(found: np.ndarray) -> np.ndarray:
    """One 16-bit register per hash function: leading zeros and mantissa of the smallest value."""
    least = np.full(len(_FACTORS), np.iinfo(np.uint64).max)
    for at in range(0, len(found), 2048):
        least = np.minimum(least, (found[at:at + 2048, None] * _FACTORS).min(0))
    part, exponent = np.frexp((least >> np.uint64(11)).astype(float))
    mantissa = np.maximum((part * 2 - 1) * (1 << MANTISSA_BITS), 0)
    return ((53 - exponent) << MANTISSA_BITS | mantissa.astype(int)).astype(np.uint16)


def sketch_documents(documents: DataFrame, words: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, a 128-bit key of the shingle set (``key_a``, ``key_b``) and ``registers``."""

    @F.pandas_udf("n_shingles long, key_a long, key_b long, registers binary")
    def make(texts: pd.Series) -> pd.DataFrame:
        sets = [shingles(t, words) for t in texts]
        return pd.DataFrame({
            "n_shingles": [len(s) for s in sets],
            "key_a": np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64),
            "key_b": np.array([_mix(s + _BASE).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64),
            "registers": [sketch(s).tobytes() if len(s) else None for s in sets]})

    return documents.select("doc_id", make("text").alias("made")).select("doc_id", "made.*")


def candidate_groups(sketches: DataFrame, work: Work) -> DataFrame:
    """``id`` and ``component`` (its group) of the sketches that may have a near copy."""
    width = 2 * ROWS
    bands = F.array(*[F.xxhash64(F.lit(i), F.substring("registers", i * width + 1, width)) for i in range(BANDS)])
    rows = sketches.select("doc_id", F.explode(bands).alias("bucket"))
    shared = work.keep(rows.groupBy("bucket").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last"))
                       .where("hub != last").drop("last"), "buckets")
    pairs = work.keep(rows.join(broadcast_if_small(shared), "bucket").where("hub != doc_id")
                      .select("hub", "doc_id").distinct(), "candidates")

    @F.pandas_udf("double")
    def similarity(a: pd.Series, b: pd.Series) -> pd.Series:
        x, y = (np.frombuffer(b"".join(s), np.uint16).reshape(len(s), -1) for s in (a, b))
        return pd.Series(((x == y).mean(1) - CHANCE) / (1 - CHANCE))

    own = sketches.select("doc_id", "registers")
    near = (pairs.join(own, "doc_id")
            .join(own.select(F.col("doc_id").alias("hub"), F.col("registers").alias("hub_registers")), "hub")
            .where(similarity("registers", "hub_registers") >= FAR_APART))
    return connected_components(near.select(F.col("hub").alias("a"), F.col("doc_id").alias("b")), work, "groups")


def links_in_block(ids: np.ndarray, asks: np.ndarray, sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect the block's members as all links of the asking ones would."""
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    sizes = np.array([len(s) for s in sets])
    ends = np.cumsum(sizes)
    starts = ends - sizes
    root, out = np.arange(len(ids)), []
    for i in np.flatnonzero(asks):
        if (root == root[i]).all():
            break
        own = np.zeros(codes.max() + 1, np.int64)
        own[codes[starts[i]:ends[i]]] = 1
        both = np.add.reduceat(own[codes], starts)
        for j in np.flatnonzero(100 * both >= SIMILARITY * (sizes + sizes[i] - both)):
            if root[j] != root[i]:
                root[root == root[j]] = root[i]
                out.append((ids[i], ids[j]))
    return out


def confirmed_links(members: DataFrame, documents: DataFrame, words: int) -> DataFrame:
    """Links (``a``, ``b``) among ``members``: ``id``, ``cells`` (array of cell key and whether the member asks)."""

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        once = cell.sort_values("asks", ascending=False).drop_duplicates("id")  # a hub may come twice
        found = links_in_block(once["id"].to_numpy(), once["asks"].to_numpy(), once["found"].tolist())
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    @F.pandas_udf("array<long>")
    def sets(texts: pd.Series) -> pd.Series:
        return pd.Series([shingles(t, words).view(np.int64) for t in texts])

    texts = documents.select(F.col("doc_id").alias("id"), "text").join(broadcast_if_small(members), "id")
    rows = texts.select("id", sets("text").alias("found"), "cells").select("id", "found", F.explode("cells").alias("c"))
    return per_cell(rows.select("id", "found", "c.cell", "c.asks"), compare, "a long, b long")


def _cells(keys: Column, asks: Column) -> Column:
    return F.transform(keys, lambda k: F.struct(k.alias("cell"), asks.alias("asks")))


def find_near_copies(documents: DataFrame, words: int = 2) -> DataFrame:
    """One row per document row: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when their sets of ``words``-word shingles have a
    Jaccard similarity of at least 0.8; ``component_id`` is the smallest id
    that links lead to, and ``kept`` marks the document with that id.  Null,
    empty and blank texts link with nothing.  A text of fewer words is one
    shingle.  Rows that repeat an id and text get the same answer.  Other
    columns are ignored; an empty table gives an empty result.
    """
    work = Work(documents.sparkSession, "near_copies")
    sketches = work.keep(sketch_documents(documents, words), "sketches")
    keys = ["key_a", "key_b", "n_shingles"]
    classes = work.keep(sketches.where("n_shingles > 0").groupBy(*keys).agg(F.min("doc_id").alias("first")), "classes")
    firsts = classes.select(F.col("first").alias("doc_id"), *keys)
    distinct = work.keep(sketches.join(firsts, ["doc_id", *keys]).dropDuplicates(["doc_id"]), "distinct")
    groups = work.keep(candidate_groups(distinct, work).join(
        distinct.select(F.col("doc_id").alias("id"), "n_shingles"), "id"), "members")

    blocks = F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_ROWS, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int")
    place = F.xxhash64("id")
    sizes = work.keep(groups.groupBy("component").agg(blocks.alias("blocks")), "group_sizes")
    # The hubs are the members with the smallest hashes of each of a few hash functions.
    hubs = groups.groupBy("component").agg(F.array_distinct(F.array(
        *[F.min_by("id", F.xxhash64("id", F.lit(i))) for i in range(HUBS)])).alias("hubs"))
    hubs = work.keep(hubs.select(F.explode("hubs").alias("id"), F.lit(True).alias("is_hub")), "hubs")
    placed = (groups.join(broadcast_if_small(sizes), "component").join(broadcast_if_small(hubs), "id", "left")
              .withColumn("block", F.pmod(place, F.col("blocks")).cast("int")))
    cell = lambda *parts: F.xxhash64("component", *parts)
    own = F.when(F.col("is_hub"), F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: cell(i))) \
        .otherwise(F.array(cell(F.col("block"))))
    first_links = work.keep(confirmed_links(placed.select("id", _cells(own, F.lit(True)).alias("cells")), documents, words),
                            "first_links")
    links = first_links

    # Members of groups of several blocks that aren't connected with most of their group yet.
    split = work.keep(placed.where("blocks > 1").select("id", "component", "blocks", "block"), "split_groups")
    if not split.isEmpty():
        parts = connected_components(first_links, work, "parts").withColumnRenamed("component", "part")
        parts = split.join(parts, "id", "left").withColumn("part", F.coalesce("part", "id"))
        parts = work.keep(parts, "split_parts")
        largest = (parts.groupBy("component", "part").count().groupBy("component")
                   .agg(F.max_by("part", F.struct("count", "part")).alias("main"), F.sum("count").alias("n"),
                        F.max("count").alias("n_main")).where("n > n_main"))
        largest = work.keep(largest.withColumn("ask_blocks", F.ceil((F.col("n") - F.col("n_main")) / BLOCK_ROWS).cast("int")),
                            "unsettled")
        rows = parts.join(broadcast_if_small(largest), "component").withColumn("asks", F.col("part") != F.col("main"))
        asked = F.transform(F.sequence(F.lit(0), F.col("ask_blocks") - 1), lambda i: F.struct(
            cell(F.col("block"), i).alias("cell"), F.lit(False).alias("asks")))
        asking = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: F.struct(
            cell(i, F.pmod(place, F.col("ask_blocks")).cast("int")).alias("cell"), F.lit(True).alias("asks")))
        members = rows.select("id", F.when(F.col("asks"), F.concat(asked, asking)).otherwise(asked).alias("cells"))
        links = first_links.unionByName(work.keep(confirmed_links(members, documents, words), "last_links"))

    found = work.keep(connected_components(links, work, "copies"), "components")
    components = work.keep(classes.join(broadcast_if_small(found), F.col("first") == F.col("id"), "left")
                           .select(*keys, F.coalesce("component", "first").alias("component_id")), "class_components")
    result = sketches.select("doc_id", *keys).join(components, keys, "left")
    component = F.coalesce("component_id", "doc_id")
    return result.select("doc_id", "n_shingles", component.alias("component_id"),
                         F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def drop_near_copies(documents: DataFrame, words: int = 5) -> DataFrame:
    """The document rows that are kept of each group of near copies, with all their columns.

    Rows without an id and texts without words stay.  Ids are taken to be unique:
    rows that share one stay or go together, so exact repeats of a kept row all
    stay.  An empty table gives an empty one.
    """
    found = find_near_copies(documents, words).where(~F.col("kept")).select("doc_id").distinct()
    return documents.join(broadcast_if_small(found), "doc_id", "left_anti").select(documents.columns)
