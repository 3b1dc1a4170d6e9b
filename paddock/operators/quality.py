"""Integrity rules of the stored schema, as distributed audits and quarantines.

Parquet enforces none of the declared rules, so they are checked here.  Each
rule is written once as a Column predicate or a key check and used for three
things: counting violations per table (:func:`audit`), tagging each stored row
with the rules it breaks (:func:`quarantine_sessions`,
:func:`quarantine_riders`), and rejecting requests in the write jobs.

The full audit scans every table once: rows leave marks for the rules they break
and the keys they hold, which are counted by key inside each task before anything
is shuffled, so a key repeated millions of times is one row per task.  Parent
rows leave marks too, which settles references without joining raw rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from paddock.db import Db
from paddock.functions.joins import in_even_tasks, join_ids
from paddock.functions.keys import code_points, is_bike_code, stored_key
from paddock.schema import (BIKE_ID_WIDTH, CLASS_DESCRIPTION_WIDTH, CLASS_ID_WIDTH, MIN_LAPS,
                            NAME_MIN_LENGTH, NAME_WIDTH, SESSION_FLOOR)

def _too_long(col: str, width: int) -> Column:
    return code_points(col) > width


# Row rules: a predicate that is true when the row breaks the rule.  A null
# value passes every rule except its own not_null rule.
def row_rules() -> dict[str, dict[str, Column]]:
    """Per table, each row rule as a predicate that is true when the row breaks it."""
    return {
        "classes": {
            "not_null_class_id": F.col("class_id").isNull(),
            "not_null_class_description": F.col("class_description").isNull(),
            "width_class_id": _too_long("class_id", CLASS_ID_WIDTH),
            "width_class_description": _too_long("class_description", CLASS_DESCRIPTION_WIDTH),
        },
        "riders": {
            "not_null_rider_id": F.col("rider_id").isNull(),
            "not_null_name": F.col("name").isNull(),
            "width_name": _too_long("name", NAME_WIDTH),
            "width_class_id": _too_long("class_id", CLASS_ID_WIDTH),
            "name_length": code_points(stored_key("name")) <= NAME_MIN_LENGTH,
        },
        "bikes": {
            "not_null_bike_id": F.col("bike_id").isNull(),
            "not_null_stable_date": F.col("stable_date").isNull(),
            "width_bike_id": _too_long("bike_id", BIKE_ID_WIDTH),
            "bike_code": F.col("bike_id").isNotNull() & ~is_bike_code("bike_id"),
        },
        "sessions": {
            "not_null_session_date": F.col("session_date").isNull(),
            "not_null_rider_id": F.col("rider_id").isNull(),
            "not_null_bike_id": F.col("bike_id").isNull(),
            "width_bike_id": _too_long("bike_id", BIKE_ID_WIDTH),
            "session_date_floor": F.col("session_date") <= F.lit(SESSION_FLOOR).cast("timestamp_ntz"),
            "min_laps": F.col("laps") < MIN_LAPS,
        },
    }

# Every rule of the full audit, in report order.
REPORT_RULES: list[tuple[str, str]] = [
    ("classes", r) for r in ["not_null_class_id", "not_null_class_description", "width_class_id",
                             "width_class_description", "pk_classes"]
] + [
    ("riders", r) for r in ["not_null_rider_id", "not_null_name", "width_name", "width_class_id",
                            "name_length", "pk_riders", "fk_rider_class"]
] + [
    ("bikes", r) for r in ["not_null_bike_id", "not_null_stable_date", "width_bike_id", "bike_code",
                           "pk_bikes"]
] + [
    ("sessions", r) for r in ["not_null_session_date", "not_null_rider_id", "not_null_bike_id",
                              "width_bike_id", "session_date_floor", "min_laps", "pk_sessions",
                              "fk_session_rider", "fk_session_bike", "bike_booked"]
]


def _flag_sums(rules: dict[str, Column]) -> list[Column]:
    return [F.sum(F.when(cond, 1).otherwise(0)).alias(name) for name, cond in rules.items()]


def _as_rows(wide: DataFrame, table: str, rules: list[str]) -> DataFrame:
    """Turn a one-row DataFrame of counts into (table_name, rule, violations) rows."""
    cells = [F.struct(F.lit(table).alias("table_name"), F.lit(r).alias("rule"),
                      F.coalesce(F.col(r), F.lit(0)).cast("long").alias("violations"))
             for r in rules]
    return wide.select(F.explode(F.array(*cells)).alias("c")).select("c.*")


def _keyed_counts(df: DataFrame, key: Column, extra_rules: dict[str, Column] | None = None) -> DataFrame:
    """Rows per key, plus per-key sums of row-rule flags."""
    return df.groupBy(key.alias("_key")).agg(F.count(F.lit(1)).alias("_rows"),
                                            *_flag_sums(extra_rules or {}))


def _with_parent(child_keys: DataFrame, parent_keys: DataFrame) -> DataFrame:
    """Child keys with their row counts and whether a parent holds the key.

    Child and parent keys are unioned and grouped once, which needs no join
    and keeps a hot child key to one partial row per task.
    """
    c = child_keys.select("_key", F.col("_rows"), F.lit(False).alias("_parent"))
    p = parent_keys.select(F.col("_key"), F.lit(0).cast("long").alias("_rows"), F.lit(True).alias("_parent"))
    return c.unionByName(p).groupBy("_key").agg(F.sum("_rows").alias("_rows"),
                                                F.max("_parent").alias("_parent"))


def dangling_keys(child: DataFrame, key: Column, parent: DataFrame, parent_key: Column) -> DataFrame:
    """Non-null child keys (as ``_key``, with their row count) that no parent holds."""
    refs = _with_parent(_keyed_counts(child, key), parent.select(parent_key.alias("_key")))
    return refs.where(F.col("_key").isNotNull() & ~F.col("_parent")).select("_key", "_rows")


def _dangling(child: DataFrame, key: Column, parent: DataFrame, parent_key: Column) -> Column:
    """Aggregate: child rows whose non-null key has no parent."""
    return dangling_keys(child, key, parent, parent_key).agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("v"))


def _scalar(df: DataFrame, name: str) -> DataFrame:
    return df.select(F.col(df.columns[0]).alias(name))


def session_key_counts(sessions: DataFrame) -> DataFrame:
    """Rows per (bike key, session_date, rider_id), null parts kept."""
    return sessions.groupBy(stored_key("bike_id").alias("bike_key"), "session_date", "rider_id") \
        .agg(F.count(F.lit(1)).alias("_rows"))


# Every rule in one grouping --------------------------------------------------------

# The columns that hold a rule's key: an id, an instant and a number, where it has them.
KEY = ["text", "instant", "number"]


def _key_rules() -> dict[str, dict[str, dict[str, Column]]]:
    """Per table, the key that each key or reference rule groups by."""
    bike, rider, at = stored_key("bike_id"), F.col("rider_id"), F.col("session_date")
    return {
        "classes": {"pk_classes": {"text": stored_key("class_id")}},
        "riders": {"pk_riders": {"number": rider}, "fk_rider_class": {"text": stored_key("class_id")}},
        "bikes": {"pk_bikes": {"text": bike}},
        "sessions": {"pk_sessions": {"text": bike, "instant": at, "number": rider}, "bike_booked": {"text": bike, "instant": at},
                     "fk_session_rider": {"number": rider}, "fk_session_bike": {"text": bike}},
    }


# Per table, the reference rules that its rows are parents for, and the key that its rows hold.
PARENT_OF = {"classes": ("fk_rider_class", "pk_classes"), "riders": ("fk_session_rider", "pk_riders"),
             "bikes": ("fk_session_bike", "pk_bikes")}


def marks(db: Db, rules: list[tuple[str, str]]) -> DataFrame:
    """``rule`` (its place in :data:`REPORT_RULES`), a key, and how many rows hold it.

    Each table is scanned once: a row leaves one mark for each key that it
    holds and each reference that it is a parent for.  One more, whose rule is
    null, has a bit set in ``number`` for each row rule that the row breaks.
    Marks are counted by key, at first inside every task, so a key that holds
    most rows is no burden.  ``parent`` tells whether a parent row has the key.
    """
    types = {"text": "string", "instant": "timestamp_ntz", "number": "long"}

    def mark(rule: tuple[str, str] | None, key: dict[str, Column], rows: int = 1) -> Column:
        number = F.lit(None).cast("int") if rule is None else F.lit(REPORT_RULES.index(rule))
        return F.struct(number.alias("rule"), *[key.get(c, F.lit(None)).cast(t).alias(c) for c, t in types.items()],
                        F.lit(rows).cast("long").alias("rows"), F.lit(rows == 0).alias("parent"))

    keyed, parts = _key_rules(), []
    for table, row_rule in row_rules().items():
        bits = [F.when(broken, 1 << REPORT_RULES.index((table, r))).otherwise(0) for r, broken in row_rule.items() if (table, r) in rules]
        found = []
        if bits:
            number = reduce(Column.__add__, bits)
            found.append(F.when(number > 0, mark(None, {"number": number})))
        held = [((table, r), key, 1) for r, key in keyed[table].items()]
        if table in PARENT_OF:
            reference, own = PARENT_OF[table]
            held += [(rule, keyed[table][own], 0) for rule in REPORT_RULES if rule[1] == reference]
        for rule, key, rows in held:
            if rule in rules:
                whole = F.lit(True)
                for part in key.values():
                    whole = whole & part.isNotNull()
                found.append(F.when(whole, mark(rule, key, rows)))
        if found:
            parts.append(in_even_tasks(getattr(db, table)).select(F.explode(F.array(*found)).alias("m")).where("m is not null").select("m.*"))
    return _union(parts).groupBy("rule", *KEY).agg(F.sum("rows").alias("rows"), F.max("parent").alias("parent"))


def violations(found: DataFrame) -> DataFrame:
    """The broken rules among :func:`marks`, with the number of ``violations`` (repeated keys count once, else rows)."""
    numbers = lambda fits: [i for i, (_, r) in enumerate(REPORT_RULES) if fits(r)]
    once = F.col("rule").isin(numbers(lambda r: r.startswith("pk_") or r == "bike_booked"))
    reference = F.col("rule").isin(numbers(lambda r: r.startswith("fk_")))
    count = F.when(once, (F.col("rows") > 1).cast("long")).when(reference & F.col("parent"), 0).otherwise(F.col("rows"))
    broken_bits = F.filter(F.sequence(F.lit(0), F.lit(len(REPORT_RULES) - 1)), lambda i: F.call_function("getbit", F.col("number"), i) == 1)
    by_row = found.where("rule is null").withColumn("rule", F.explode(broken_bits)).withColumn("violations", F.col("rows"))
    return found.where("rule is not null").withColumn("violations", count).where("violations > 0").unionByName(by_row)


def audit(db: Db) -> DataFrame:
    """Violation counts of every table and rule, zero counts included (27 rows)."""
    names = db.classes.sparkSession.createDataFrame([(i, t, r) for i, (t, r) in enumerate(REPORT_RULES)], "rule int, table_name string, name string")
    counts = violations(marks(db, REPORT_RULES)).groupBy("rule").agg(F.sum("violations").alias("violations"))
    return names.join(counts, "rule", "left").select("table_name", F.col("name").alias("rule"), F.coalesce("violations", F.lit(0)).alias("violations"))


def audit_not_null(db: Db) -> DataFrame:
    """Nulls in the nine columns declared not null."""
    parts = []
    for table, cols in [("classes", ["class_id", "class_description"]), ("riders", ["rider_id", "name"]),
                        ("bikes", ["bike_id", "stable_date"]),
                        ("sessions", ["session_date", "rider_id", "bike_id"])]:
        rules = {f"not_null_{c}": row_rules()[table][f"not_null_{c}"] for c in cols}
        parts.append(_as_rows(getattr(db, table).agg(*_flag_sums(rules)), table, list(rules)))
    return _union(parts)


def audit_width(db: Db) -> DataFrame:
    """Values longer than their declared width."""
    parts = []
    for table, rules in [("classes", ["width_class_id", "width_class_description"]),
                         ("riders", ["width_name", "width_class_id"]),
                         ("bikes", ["width_bike_id"]), ("sessions", ["width_bike_id"])]:
        sel = {r: row_rules()[table][r] for r in rules}
        parts.append(_as_rows(getattr(db, table).agg(*_flag_sums(sel)), table, rules))
    return _union(parts)


def _row_rule(db: Db, table: str, rule: str) -> DataFrame:
    return _as_rows(getattr(db, table).agg(*_flag_sums({rule: row_rules()[table][rule]})), table, [rule])


def audit_name_length(db: Db) -> DataFrame:
    return _row_rule(db, "riders", "name_length")


def audit_bike_code(db: Db) -> DataFrame:
    return _row_rule(db, "bikes", "bike_code")


def audit_session_date(db: Db) -> DataFrame:
    return _row_rule(db, "sessions", "session_date_floor")


def audit_min_laps(db: Db) -> DataFrame:
    return _row_rule(db, "sessions", "min_laps")


def _repeated_keys(df: DataFrame, key: Column, table: str, rule: str) -> DataFrame:
    counts = df.groupBy(key.alias("_key")).agg(F.count(F.lit(1)).alias("_rows"))
    wide = counts.where(F.col("_key").isNotNull() & (F.col("_rows") > 1)).agg(F.count(F.lit(1)).alias(rule))
    return _as_rows(wide, table, [rule])


def audit_primary_keys(db: Db) -> DataFrame:
    return _union([_repeated_keys(db.classes, stored_key("class_id"), "classes", "pk_classes"),
                   _repeated_keys(db.riders, F.col("rider_id"), "riders", "pk_riders"),
                   _repeated_keys(db.bikes, stored_key("bike_id"), "bikes", "pk_bikes")])


def audit_session_key(db: Db) -> DataFrame:
    keys = session_key_counts(db.sessions)
    wide = keys.where(F.col("bike_key").isNotNull() & F.col("session_date").isNotNull()
                      & F.col("rider_id").isNotNull() & (F.col("_rows") > 1)) \
        .agg(F.count(F.lit(1)).alias("pk_sessions"))
    return _as_rows(wide, "sessions", ["pk_sessions"])


def audit_double_booking(db: Db) -> DataFrame:
    slots = db.sessions.where(F.col("bike_id").isNotNull() & F.col("session_date").isNotNull()) \
        .groupBy(stored_key("bike_id").alias("bike_key"), "session_date").agg(F.count(F.lit(1)).alias("_rows"))
    wide = slots.where(F.col("_rows") > 1).agg(F.count(F.lit(1)).alias("bike_booked"))
    return _as_rows(wide, "sessions", ["bike_booked"])


def audit_foreign_keys(db: Db) -> DataFrame:
    return _union([
        _as_rows(_scalar(_dangling(db.riders, stored_key("class_id"), db.classes, stored_key("class_id")),
                         "fk_rider_class"), "riders", ["fk_rider_class"]),
        _as_rows(_scalar(_dangling(db.sessions, F.col("rider_id"), db.riders, F.col("rider_id")),
                         "fk_session_rider"), "sessions", ["fk_session_rider"]),
        _as_rows(_scalar(_dangling(db.sessions, stored_key("bike_id"), db.bikes, stored_key("bike_id")),
                         "fk_session_bike"), "sessions", ["fk_session_bike"]),
    ])


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Per-row tagging --------------------------------------------------------------

def _rules_array(rules: dict[str, Column]) -> Column:
    names = sorted(rules)
    return F.array_sort(F.array_compact(F.array(*[F.when(rules[n], F.lit(n)) for n in names])))


def _tagged(db: Db, table: str) -> DataFrame:
    """Every row of ``table`` with ``rules``: the sorted names of the rules it breaks.

    The ids that break a key or reference rule are found in one grouping and
    written out; only they are joined back to the rows.  Rules on slots hold for
    most rows of a busy track, so those are settled by :func:`_sharing_slots`.
    """
    keyed = {name: next(iter(key.items())) for name, key in _key_rules()[table].items() if len(key) == 1}
    broken = violations(marks(db, [(table, r) for r in keyed])).select("rule", *KEY).checkpoint()
    rows, rules = getattr(db, table), dict(row_rules()[table])
    columns = rows.columns
    for name, (column, value) in keyed.items():
        flag = f"_{name}"
        key = f"{flag}_{column}"
        keys = broken.where(F.col("rule") == REPORT_RULES.index((table, name))).select(F.col(column).alias(key), F.lit(True).alias(flag))
        rows = join_ids(rows.withColumn(key, value), keys, key, "left", counted=getattr(db, table).withColumn(key, value)).drop(key)
        rules[name] = F.col(flag).isNotNull()
    if table == "sessions":
        rows = _sharing_slots(rows)
        rules |= {name: F.col(f"_{name}") for name in ("pk_sessions", "bike_booked")}
    return rows.select(*columns, _rules_array(rules).alias("rules"))


def _sharing_slots(sessions: DataFrame) -> DataFrame:
    """Add ``_bike_booked`` and ``_pk_sessions``: whether another row has the same bike and instant, and the same rider too.

    Rows are shuffled once, by slot.  Such rows then lie next to each other, so
    a row looks only at the one before and the one after it.
    """
    slot = Window.partitionBy("_slot_bike", "session_date").orderBy("rider_id")
    whole = F.col("_slot_bike").isNotNull() & F.col("session_date").isNotNull()
    beside = [F.lag(F.struct("rider_id")).over(slot), F.lead(F.struct("rider_id")).over(slot)]
    rows = sessions.withColumn("_slot_bike", stored_key("bike_id")).withColumns({"_before": beside[0], "_after": beside[1]})
    same = F.coalesce(F.col("_before.rider_id") == F.col("rider_id"), F.lit(False)) | F.coalesce(F.col("_after.rider_id") == F.col("rider_id"), F.lit(False))
    return rows.withColumns({"_bike_booked": whole & (F.col("_before").isNotNull() | F.col("_after").isNotNull()),
                             "_pk_sessions": whole & same}).drop("_slot_bike", "_before", "_after")


def tag_sessions(db: Db) -> DataFrame:
    """Every stored session with the sorted names of the rules it breaks."""
    return _tagged(db, "sessions")


def tag_riders(db: Db) -> DataFrame:
    """Every stored rider row with the sorted names of the rules it breaks."""
    return _tagged(db, "riders")


# Reference queries (DuckDB, over views named after the stored tables) stating
# what each audit returns; the tests compare the DataFrame results with them.
ROW_RULE_SQL = {
    "classes": {
        "not_null_class_id": "class_id is null",
        "not_null_class_description": "class_description is null",
        "width_class_id": "length(class_id) > 6",
        "width_class_description": "length(class_description) > 51",
    },
    "riders": {
        "not_null_rider_id": "rider_id is null",
        "not_null_name": "name is null",
        "width_name": "length(name) > 50",
        "width_class_id": "length(class_id) > 6",
        "name_length": "length(rtrim(name)) <= 4",
    },
    "bikes": {
        "not_null_bike_id": "bike_id is null",
        "not_null_stable_date": "stable_date is null",
        "width_bike_id": "length(bike_id) > 6",
        "bike_code": "bike_id is not null and not regexp_full_match(bike_id, '[0-9]{3}[HYS]-[AP]')",
    },
    "sessions": {
        "not_null_session_date": "session_date is null",
        "not_null_rider_id": "rider_id is null",
        "not_null_bike_id": "bike_id is null",
        "width_bike_id": "length(bike_id) > 6",
        "session_date_floor": "session_date <= timestamp '2017-09-01 00:00:00'",
        "min_laps": "laps < 10",
    },
}

KEY_RULE_SQL = {
    ("classes", "pk_classes"): "select count(*) from (select 1 from classes where class_id is not null"
                               " group by rtrim(class_id) having count(*) > 1)",
    ("riders", "pk_riders"): "select count(*) from (select 1 from riders where rider_id is not null"
                             " group by rider_id having count(*) > 1)",
    ("bikes", "pk_bikes"): "select count(*) from (select 1 from bikes where bike_id is not null"
                           " group by rtrim(bike_id) having count(*) > 1)",
    ("sessions", "pk_sessions"): "select count(*) from (select 1 from sessions where session_date is not null"
                                 " and rider_id is not null and bike_id is not null"
                                 " group by session_date, rider_id, rtrim(bike_id) having count(*) > 1)",
    ("sessions", "bike_booked"): "select count(*) from (select 1 from sessions where session_date is not null"
                                 " and bike_id is not null group by rtrim(bike_id), session_date"
                                 " having count(*) > 1)",
    ("riders", "fk_rider_class"): "select count(*) from riders where class_id is not null and rtrim(class_id)"
                                  " not in (select rtrim(class_id) from classes where class_id is not null)",
    ("sessions", "fk_session_rider"): "select count(*) from sessions where rider_id is not null and rider_id"
                                      " not in (select rider_id from riders where rider_id is not null)",
    ("sessions", "fk_session_bike"): "select count(*) from sessions where bike_id is not null and rtrim(bike_id)"
                                     " not in (select rtrim(bike_id) from bikes where bike_id is not null)",
}


def _rule_sql(table: str, rule: str) -> str:
    if rule in ROW_RULE_SQL.get(table, {}):
        count = f"select count(*) from {table} where {ROW_RULE_SQL[table][rule]}"
    else:
        count = KEY_RULE_SQL[(table, rule)]
    return f"select '{table}' as table_name, '{rule}' as rule, cast(({count}) as bigint) as violations"


def audit_sql(rules: list[tuple[str, str]]) -> str:
    return "\nunion all\n".join(_rule_sql(t, r) for t, r in rules)


AUDIT_REPORT_SQL = audit_sql(REPORT_RULES)
AUDIT_NOT_NULL_SQL = audit_sql([(t, r) for t, r in REPORT_RULES if r.startswith("not_null_")])
AUDIT_WIDTH_SQL = audit_sql([(t, r) for t, r in REPORT_RULES if r.startswith("width_")])
AUDIT_PRIMARY_KEYS_SQL = audit_sql([("classes", "pk_classes"), ("riders", "pk_riders"), ("bikes", "pk_bikes")])
AUDIT_SESSION_KEY_SQL = audit_sql([("sessions", "pk_sessions")])
AUDIT_FOREIGN_KEYS_SQL = audit_sql([("riders", "fk_rider_class"), ("sessions", "fk_session_rider"),
                                    ("sessions", "fk_session_bike")])
AUDIT_NAME_LENGTH_SQL = audit_sql([("riders", "name_length")])
AUDIT_BIKE_CODE_SQL = audit_sql([("bikes", "bike_code")])
AUDIT_SESSION_DATE_SQL = audit_sql([("sessions", "session_date_floor")])
AUDIT_MIN_LAPS_SQL = audit_sql([("sessions", "min_laps")])
AUDIT_DOUBLE_BOOKING_SQL = audit_sql([("sessions", "bike_booked")])


def _rules_list_sql(preds: dict[str, str]) -> str:
    cases = ", ".join(f"case when {preds[n]} then '{n}' end" for n in sorted(preds))
    return f"list_sort(list_filter([{cases}], lambda x: x is not null))"


QUARANTINE_SESSIONS_SQL = """
with t as (
  select *,
    count(*) over (partition by session_date, rider_id, rtrim(bike_id)) as key_rows,
    count(*) over (partition by rtrim(bike_id), session_date) as slot_rows
  from sessions
), r as (
  select session_date, rider_id, bike_id, laps, """ + _rules_list_sql({
    **ROW_RULE_SQL["sessions"],
    "pk_sessions": "session_date is not null and rider_id is not null and bike_id is not null and key_rows > 1",
    "bike_booked": "session_date is not null and bike_id is not null and slot_rows > 1",
    "fk_session_rider": "rider_id is not null and rider_id not in (select rider_id from riders"
                        " where rider_id is not null)",
    "fk_session_bike": "bike_id is not null and rtrim(bike_id) not in (select rtrim(bike_id) from bikes"
                       " where bike_id is not null)",
}) + """ as rules from t
)
select * from r where len(rules) > 0
"""

QUARANTINE_RIDERS_SQL = """
with t as (select *, count(*) over (partition by rider_id) as id_rows from riders),
r as (
  select rider_id, name, class_id, """ + _rules_list_sql({
    **ROW_RULE_SQL["riders"],
    "pk_riders": "rider_id is not null and id_rows > 1",
    "fk_rider_class": "class_id is not null and rtrim(class_id) not in (select rtrim(class_id) from classes"
                      " where class_id is not null)",
}) + """ as rules from t
)
select * from r where len(rules) > 0
"""
