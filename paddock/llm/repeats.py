"""Long passages that occur more than once, found with a logarithmic family of suffix arrays.

A passage of ``LENGTH`` bytes is repeated if the same bytes start anywhere else.
Keeping every suffix would take many times the input's space, so a text's
suffixes are sampled by content: of the ``LENGTH``-byte passage at each place,
the 128 bytes with the smallest hash inside it are its anchor.  Equal passages
have equal anchors, so nothing is missed.

1. Documents come in batches.  A batch's anchors, sorted, are its suffix array.
   It is scanned against every level of the family for anchors seen before,
   then becomes a level; levels of equal size merge into one of twice the size.
2. Only passages around repeated anchors are looked at again.  Where all copies
   of an anchor have the same surroundings, they are repeated as a whole.
   Elsewhere one copy of each surrounding is cut into parts of ``PART``
   passages, placed by the anchor.  Bytes that only part of the copies share
   begin or end inside a part, so single passages are compared there alone.
3. The bytes that repeated passages cover are removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache, reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from paddock.functions.joins import broadcast_if_small
from paddock.llm.tables import Work

LENGTH, ANCHOR = 400, 128
BATCHES = 4
PART = 21
_CHOICES = LENGTH - ANCHOR + 1
BROADCAST_RUNS = 500_000  # at most 64 bytes each
_RUNS = 1000  # runs hashed together
_PIECE = 1 << 20  # passages worked on at a time
_PLACE_BITS = np.uint64(21)
_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the hash base and of its inverse, modulo 2**64."""
    inverse = np.uint64(pow(_BASE, -1, 1 << 64))
    one = np.ones(size, np.uint64)
    return tuple(np.append(one[:1], np.multiply.accumulate(one[1:] * b)) for b in (np.uint64(_BASE), inverse))


class Hashes:
    """64-bit hashes of any passage of ``data``."""

    def __init__(self, data: np.ndarray):
        powers, self.back = _powers(_PIECE + 2 * LENGTH)
        self.sums = np.append(np.uint64(0), np.cumsum(_VALUES[data] * powers[:len(data)]))

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return self._mixed((self.sums[end] - self.sums[start]) * self.back[start])

    def all(self, size: int) -> np.ndarray:
        """The hash of the ``size`` bytes from every place on."""
        n = len(self.sums) - size
        return self._mixed((self.sums[size:] - self.sums[:n]) * self.back[:n])

    @staticmethod
    def _mixed(h: np.ndarray) -> np.ndarray:
        h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return h ^ (h >> np.uint64(32))


def anchors(text: bytes) -> Iterator[pd.DataFrame]:
    """Runs of passages with one anchor: the places ``low`` to ``high`` where they start, and hashes.

    ``anchor`` hashes the anchor's bytes and ``place`` is its distance from
    ``low``; ``around`` hashes all bytes of the run's passages and ``place``.
    """
    for at in range(0, len(text) - LENGTH + 1, _PIECE):
        data = np.frombuffer(text, np.uint8, min(len(text) - at, _PIECE + LENGTH - 1), at)
        hashes = Hashes(data)
        grams = hashes.all(ANCHOR)
        # The smallest hash of each run of _CHOICES grams, with its place in the low bits.
        least = (grams >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(grams), dtype=np.uint64)
        width = 1
        while width * 2 <= _CHOICES:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        rest = _CHOICES - width
        least = np.minimum(least[:len(least) - rest], least[rest:])
        place = (least & np.uint64((1 << 21) - 1)).astype(np.int64)
        low = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
        high = np.append(low[1:], len(place)) - 1
        around = hashes.of(low, high + LENGTH) ^ ((place[low] - low).astype(np.uint64) * np.uint64(_BASE))
        yield pd.DataFrame({"low": low + at, "high": high + at, "place": place[low] - low,
                            "anchor": grams[place[low]].view(np.int64), "around": around.view(np.int64)})


def sample_suffixes(texts: DataFrame) -> DataFrame:
    """``text_key`` and the runs of :func:`anchors` for every text."""

    def sample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for key, text in zip(b["text_key"], b["text"]):
                for part in anchors(text.encode()):
                    yield part.assign(text_key=key)

    return texts.mapInPandas(joined_frames(sample),
                             "text_key long, low long, high long, place long, anchor long, around long")


def joined_frames(make, rows: int = 100_000):
    """``make`` with its many small frames put together to fewer, larger ones."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, n = [], 0
        for frame in make(batches):
            held.append(frame)
            n += len(frame)
            if n >= rows:
                yield pd.concat(held)
                held, n = [], 0
        if held:
            yield pd.concat(held)

    return run


class SuffixLevels:
    """Levels of sorted anchors; a level of rank r holds 2**r batches."""

    def __init__(self, work: Work):
        self.work, self.levels, self.repeated, self.added = work, [], [], 0

    def add(self, suffixes: DataFrame) -> None:
        """Scan a batch against all levels, keep what repeats, and store the batch as a level."""
        self.added += 1
        name = f"batch_{self.added}"
        batch = self.work.keep(suffixes.groupBy("anchor").agg((F.count(F.lit(1)) > 1).alias("twice"))
                               .sortWithinPartitions("anchor"), name)
        seen = [batch.where("twice").select("anchor")]
        seen += [batch.select("anchor").join(level, "anchor", "left_semi") for _, level in self.levels]
        for i, found in enumerate(seen):
            self.repeated.append(self.work.keep(found, f"{name}_repeats_{i}"))
        rank, level = 0, batch.select("anchor")
        while self.levels and self.levels[-1][0] == rank:
            level = self.levels.pop()[1].unionByName(level).distinct()
            rank += 1
        if rank:
            level = self.work.keep(level.sortWithinPartitions("anchor"), f"{name}_level_{rank}")
        self.levels.append((rank, level))

    def repeated_anchors(self) -> DataFrame:
        out = self.repeated[0]
        for more in self.repeated[1:]:
            out = out.unionByName(more)
        return out.distinct()


def _hashed_runs(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, np.ndarray, Hashes]]:
    """Many runs at a time: their columns, where each one's bytes begin, and the hashes of all their bytes."""

    def together(runs: list[dict], pieces: list[bytes]) -> tuple[pd.DataFrame, np.ndarray, Hashes]:
        begin = np.cumsum([0, *map(len, pieces[:-1])])
        return pd.DataFrame(runs), begin, Hashes(np.frombuffer(b"".join(pieces), np.uint8))

    runs, pieces = [], []
    for b in batches:
        for text, wanted in zip(b["text"], b["runs"]):
            data = text.encode()
            for run in wanted:
                runs.append(run)
                pieces.append(data[run["low"]:run["high"] + LENGTH])
                if len(runs) == _RUNS:
                    yield together(runs, pieces)
                    runs, pieces = [], []
    if runs:
        yield together(runs, pieces)


def _spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, number within the row) for ``counts[row]`` entries of every row."""
    row = np.repeat(np.arange(len(counts)), counts)
    return row, np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)


def cut_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every run in parts of up to ``PART`` passages, from ``low`` to ``high``.

    Two runs can share a passage of a part only if their ``inner`` are equal,
    and share all its passages if their ``outer`` are.
    """
    for runs, begin, hashes in _hashed_runs(batches):
        place, last = runs["place"].to_numpy(), (runs["high"] - runs["low"]).to_numpy()
        lowest = (place - last) // PART
        row, number = _spread(place // PART - lowest + 1)
        end = place[row] - (lowest[row] + number) * PART  # the last passage that a whole part would have
        start = end - PART + 1
        first, final = np.maximum(start, 0), np.minimum(end, last[row])
        at = begin[row]
        yield pd.DataFrame({
            "text_key": runs["text_key"].to_numpy()[row], "around": runs["around"].to_numpy()[row],
            "run_low": runs["low"].to_numpy()[row], "first": first, "last": final,
            "inner": hashes.of(at + end, at + start + LENGTH).view(np.int64),
            "outer": hashes.of(at + first, at + final + LENGTH).view(np.int64)})


def cut_passages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The hash of every single passage of the runs, and its ``offset``, counted on from the run's ``first``."""
    for runs, begin, hashes in _hashed_runs(batches):
        row, number = _spread((runs["high"] - runs["low"] + 1).to_numpy())
        at = begin[row] + number
        yield pd.DataFrame({"around": runs["around"].to_numpy()[row], "offset": runs["first"].to_numpy()[row] + number,
                            "passage": hashes.of(at, at + LENGTH).view(np.int64)})


def _by_text(rows: DataFrame, name: str) -> DataFrame:
    """The distinct ``rows`` of each ``text_key`` as one array, to be broadcast only if all rows together are few."""
    lists = rows.groupBy("text_key").agg(F.collect_set(F.struct("*")).alias(name))
    return F.broadcast(lists) if rows.limit(BROADCAST_RUNS + 1).count() <= BROADCAST_RUNS else lists


def _with_runs(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The texts that ``wanted`` names, each with its ``runs``."""
    return texts.join(_by_text(wanted, "runs"), "text_key").select("text", "runs")


def _repeated(rows: DataFrame, key: str) -> DataFrame:
    return rows.groupBy(key).count().where("count > 1").select(key)


def partly_repeated(texts: DataFrame, wanted: DataFrame, work: Work) -> DataFrame:
    """``around``, and the ``first`` and ``last`` of its passages that other surroundings hold too.

    All passages of a run hold its anchor, so the bytes that they cover are one
    span, whichever passages between the two are repeated.
    """
    ends = [F.min("first").alias("first"), F.max("last").alias("last")]
    parts = work.keep(_with_runs(texts, wanted).mapInPandas(
        cut_parts, "text_key long, around long, run_low long, first long, last long, inner long, outer long"), "parts")
    whole = work.keep(_repeated(parts, "outer"), "repeated_parts")
    sure = work.keep(parts.join(broadcast_if_small(whole), "outer", "left_semi").groupBy("around").agg(*ends), "sure")

    # Parts beyond the sure ones may still hold repeated passages; all parts that could share them are compared.
    known = sure.select("around", F.col("first").alias("sure_first"), F.col("last").alias("sure_last"))
    shared = work.keep(_repeated(parts, "inner"), "shared_parts")
    beyond = (parts.join(broadcast_if_small(shared), "inner", "left_semi").join(broadcast_if_small(known), "around", "left")
              .where("sure_first is null or first < sure_first or last > sure_last").select("inner").distinct())
    open_parts = parts.join(broadcast_if_small(work.keep(beyond, "open_parts")), "inner", "left_semi").select(
        "text_key", "around", "first", (F.col("run_low") + F.col("first")).alias("low"),
        (F.col("run_low") + F.col("last")).alias("high"))
    passages = work.keep(_with_runs(texts, open_parts).mapInPandas(
        cut_passages, "around long, offset long, passage long"), "passages")
    twice = work.keep(_repeated(passages, "passage"), "repeated_passages")
    single = (passages.join(broadcast_if_small(twice), "passage", "left_semi")
              .select("around", F.col("offset").alias("first"), F.col("offset").alias("last")))
    return work.keep(sure.unionByName(single).groupBy("around").agg(*ends), "partly")


def remove_spans(text: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[bytes, int, int]:
    """(the remaining bytes, how many were removed, in how many maximal runs)."""
    order = np.argsort(starts, kind="stable")
    kept, at, runs, removed = [], 0, 0, 0
    for start, end in zip(starts[order].tolist(), np.maximum.accumulate(ends[order]).tolist()):
        if start > at or not runs:
            kept.append(text[at:start])
            runs += 1
            at = start
        removed += max(0, end - at)
        at = max(at, end)
    return b"".join([*kept, text[at:]]), removed, runs


def remove_repeats(documents: DataFrame, batches: int = BATCHES) -> DataFrame:
    """One row per document row: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` and ``shortened``.

    A byte is removed where a 400-byte passage covers it that also starts
    anywhere else, in the same document or another.  Matches never cross
    documents.  Texts are UTF-8; a null text is empty, and shorter texts than
    400 bytes lose nothing.  ``shortened`` tells whether any byte was removed.  Repeated rows are copies of each other.  Other
    columns are ignored; an empty table gives an empty result.
    """
    work = Work(documents.sparkSession, "repeats")
    text = F.coalesce(F.col("text"), F.lit(""))
    texts = documents.select("doc_id", text.alias("text"), F.xxhash64("doc_id", text).alias("text_key"))
    long = texts.where(F.octet_length("text") >= LENGTH).select("text_key", "text")

    index, sampled = SuffixLevels(work), []
    for i in range(batches):
        batch = long.where(F.pmod(F.col("text_key"), F.lit(batches)) == i)
        sampled.append(work.keep(sample_suffixes(batch), f"suffixes_{i}"))
        index.add(sampled[-1].select("anchor"))
    repeated = work.keep(index.repeated_anchors(), "repeated_anchors")
    runs = work.keep(reduce(DataFrame.unionByName, sampled).join(broadcast_if_small(repeated), "anchor", "left_semi"), "runs")

    arounds = work.keep(runs.groupBy("around", "anchor").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("text_key", "low", "high", "place")).alias("one")), "arounds")
    mixed = work.keep(arounds.groupBy("anchor").count().where("count > 1").select("anchor"), "mixed_anchors")
    wanted = arounds.join(broadcast_if_small(mixed), "anchor", "left_semi").select("around", "one.*")
    partly = partly_repeated(long, wanted, work)

    whole = arounds.where("n > 1").select("around", F.lit(0).alias("first"), F.lit(None).cast("long").alias("last"))
    cover = whole.unionByName(partly.join(whole, "around", "left_anti"))
    spans = (runs.join(broadcast_if_small(work.keep(cover, "cover")), "around")
             .select("text_key", (F.col("low") + F.col("first")).alias("start"),
                     (F.coalesce(F.col("low") + F.col("last"), F.col("high")) + LENGTH).alias("end")))
    spans = work.keep(spans, "spans")

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept_sha256 string, shortened boolean")
    def cut(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
        rows = []
        for text, start, end in zip(texts, starts, ends):
            data, removed, n = text.encode(), 0, 0
            size = len(data)
            if start is not None:
                data, removed, n = remove_spans(data, start, end)
            rows.append((size, removed, n, hashlib.sha256(data).hexdigest(), removed > 0))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256", "shortened"])

    return (texts.join(_by_text(spans, "spans"), "text_key", "left")
            .select("doc_id", cut("text", "spans.start", "spans.end").alias("left")).select("doc_id", "left.*"))
