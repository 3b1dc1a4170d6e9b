"""Learned lap behaviour: predicting unreported laps and flagging implausible reports.

The model is a median per rider (or per bike, or per season and hour) shrunk
toward the overall median:

    prediction = (n * own_median + k * overall_median) / (n + k)

where ``n`` is the number of labelled sessions.  Small ``k`` trusts each one's
own history, large ``k`` trusts the whole track.  ``k`` is picked from a grid by
mean absolute error on a seeded validation split of the labelled keys, so the
model adapts to how much riders really differ.  Everything is worked out from
one table of how often each lap count occurs, so sessions are read once per
model and a rider holding a large share of them costs one row per lap count;
only scalars (the overall median, one error per grid value) reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from paddock.functions.keys import request_bike_id, stored_key
from paddock.schema import MIN_LAPS

# Shrinkage strengths tried; None stands for "the overall median only".
SHRINK_GRID = [0.0, 1.0, 3.0, 10.0, 30.0, 100.0, 300.0, None]
VALIDATION_SHARE = 10  # one labelled key in this many is held out when picking k
# Modified z-score above which a value is an outlier (Iglewicz and Hoaglin),
# and the factor that turns a median absolute deviation into a standard deviation.
OUTLIER_Z = 3.5
MAD_TO_SD = 1.4826
KEY = ["session_date", "rider_id", "bike_id"]
SEASON_AND_HOUR = "month(session_date) * 100 + hour(session_date)"


def session_keys(sessions: DataFrame) -> DataFrame:
    """Sessions with the bike id as it compares (trailing spaces removed)."""
    return sessions.withColumn("bike_id", stored_key("bike_id"))


def labelled(sessions: DataFrame) -> DataFrame:
    """Training rows: reported laps of at least the minimum."""
    return session_keys(sessions).where(F.col("laps") >= MIN_LAPS).select(*KEY, "laps")


def unreported_keys(sessions: DataFrame) -> DataFrame:
    """Distinct session keys whose rows all have null laps."""
    return (session_keys(sessions).groupBy(*KEY).agg(F.count("laps").alias("_n"))
            .where(F.col("_n") == 0).select(*KEY))


def held_out(seed: int, share: int = VALIDATION_SHARE) -> Column:
    """True for a seeded pseudo-random 1/share of session keys (the same key always alike)."""
    return F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in KEY]), F.lit(share)) == 0


def _median(value: Column | str) -> Column:
    """The median of values that stand for ``_times`` sessions each."""
    return F.percentile(value, F.lit(0.5), F.col("_times"))


@dataclass(frozen=True)
class LapModel:
    by: str  # SQL expression of what laps are learned for
    overall: float
    shrink: float | None
    medians: DataFrame  # _own, _m (median laps), _n (labelled sessions)
    counts: DataFrame  # _own, laps, _times: the labelled sessions

    def _expected(self, rows: DataFrame, name: str) -> DataFrame:
        medians = self.medians.withColumnRenamed("_own", "_known")
        return rows.join(medians, F.col("_own") == F.col("_known"), "left").withColumn(
            name, _shrunk(F.col("_m"), F.col("_n"), self.overall, self.shrink)).drop("_own", "_known", "_m", "_n")

    def expected(self, keys: DataFrame, name: str = "expected_laps") -> DataFrame:
        """Add the expected laps (double) to rows that hold the columns of ``by``."""
        return self._expected(keys.withColumn("_own", F.expr(self.by)), name)

    def predict(self, keys: DataFrame) -> DataFrame:
        """Add ``predicted_laps``: the expected laps rounded, never below the minimum."""
        return self.expected(keys).withColumn(
            "predicted_laps", F.greatest(F.round("expected_laps").cast("int"), F.lit(MIN_LAPS))).drop("expected_laps")

    def spread(self) -> float:
        """Median absolute deviation of labelled laps from their expectation, as a standard deviation."""
        off = F.abs(F.col("laps") - F.col("expected_laps"))
        mad = self._expected(self.counts, "expected_laps").agg(_median(off)).first()[0]
        return max(float(mad or 0.0) * MAD_TO_SD, 1.0)


def _shrunk(m: Column, n: Column, overall: float, k: float | None) -> Column:
    g = F.lit(float(overall))
    if k is None:
        return g
    return F.coalesce((m * n + g * F.lit(k)) / (n + F.lit(k)), g)


def _medians(counts: DataFrame) -> DataFrame:
    return counts.groupBy("_own").agg(_median("laps").alias("_m"), F.sum("_times").alias("_n"))


def fit(rows: DataFrame, seed: int = 0, by: str = "rider_id") -> LapModel:
    """Fit the shrunk median per ``by`` on labelled ``rows`` (session key and laps)."""
    counts = (rows.where(F.col("laps").isNotNull())
              .groupBy(F.expr(by).alias("_own"), held_out(seed).alias("_check"), "laps")
              .agg(F.count(F.lit(1)).alias("_times")).checkpoint())
    check, train = counts.where("_check"), counts.where("not _check")
    full_overall = counts.agg(_median("laps")).first()[0]
    if full_overall is None:
        raise ValueError("no labelled sessions to learn from")
    overall = train.agg(_median("laps")).first()[0]
    overall = full_overall if overall is None else overall
    scored = check.join(_medians(train).withColumnRenamed("_own", "_known"), F.col("_own") == F.col("_known"), "left")
    errors = scored.agg(*[F.sum(F.col("_times") * F.abs(F.col("laps") - _shrunk(F.col("_m"), F.col("_n"), overall, k)))
                          .alias(f"e{i}") for i, k in enumerate(SHRINK_GRID)]).first()
    best = min(range(len(SHRINK_GRID)), key=lambda i: (errors[i] is None, errors[i] or 0.0, i))
    return LapModel(by, float(full_overall), SHRINK_GRID[best], _medians(counts), counts.drop("_check"))


def predict_missing_laps(sessions: DataFrame, seed: int = 0) -> DataFrame:
    """Predicted laps for every session key whose laps were never reported."""
    model = fit(labelled(sessions), seed)
    return model.predict(unreported_keys(sessions)).select(*KEY, "predicted_laps")


# Implausible lap reports ------------------------------------------------------------

# What laps are compared by: the name in the output, its columns, and how sessions are grouped.
NORMALS = (("rider", "expected_laps", "rider_id"), ("bike", "bike_laps", "bike_id"), ("time", "time_laps", SEASON_AND_HOUR))


def flag_implausible_laps(sessions: DataFrame, lap_requests: DataFrame, seed: int = 0) -> DataFrame:
    """Score every lap report against the learned normal laps of its rider, bike and time.

    Columns: seq, rider_id, bike_id, session_date, laps, expected_laps (the
    rider's shrunk median), bike_laps (the bike's), time_laps (that of the
    session's month of the year and hour), rider_z, bike_z and time_z (robust
    z-scores), reasons (array) and implausible (boolean).
    Reasons: ``far_from_rider_normal``, ``far_from_bike_normal`` and
    ``far_from_time_normal`` when a z-score exceeds 3.5, ``below_minimum`` for
    fewer than 10 laps, and ``reported_before_session`` when the report predates
    the session.  Reports with null laps (clearing a value) get no score and no reason.
    """
    rows = labelled(sessions)
    r = lap_requests.select("seq", "rider_id", request_bike_id("bike_id").alias("bike_id"), "session_date", "laps",
                            "requested_at")
    for name, laps, by in NORMALS:
        model = fit(rows, seed, by)
        r = model.expected(r, laps).withColumn(laps, F.when(F.col("laps").isNotNull(), F.col(laps))) \
            .withColumn(f"{name}_z", F.abs(F.col("laps") - F.col(laps)) / F.lit(model.spread()))
    reasons = F.filter(F.array(
        *[F.when(F.col(f"{name}_z") > OUTLIER_Z, F.lit(f"far_from_{name}_normal")) for name, _, _ in NORMALS],
        F.when(F.col("laps") < MIN_LAPS, F.lit("below_minimum")),
        F.when(F.col("laps").isNotNull() & (F.col("requested_at") < F.col("session_date")),
               F.lit("reported_before_session"))), lambda x: x.isNotNull())
    return r.select("seq", "rider_id", "bike_id", "session_date", "laps", *[laps for _, laps, _ in NORMALS],
                    *[f"{name}_z" for name, _, _ in NORMALS], reasons.alias("reasons"),
                    (F.size(reasons) > 0).alias("implausible"))
