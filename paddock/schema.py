"""Declared schemas of the stored tables and request logs, and status codes."""

from pyspark.sql import types as T

CLASSES = T.StructType([
    T.StructField("class_id", T.StringType()),
    T.StructField("class_description", T.StringType()),
])

RIDERS = T.StructType([
    T.StructField("rider_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("class_id", T.StringType()),
])

BIKES = T.StructType([
    T.StructField("bike_id", T.StringType()),
    T.StructField("stable_date", T.DateType()),
])

SESSIONS = T.StructType([
    T.StructField("session_date", T.TimestampNTZType()),
    T.StructField("rider_id", T.LongType()),
    T.StructField("bike_id", T.StringType()),
    T.StructField("laps", T.IntegerType()),
])

TABLES = {"classes": CLASSES, "riders": RIDERS, "bikes": BIKES, "sessions": SESSIONS}


def _log(*fields: T.StructField) -> T.StructType:
    return T.StructType(
        [T.StructField("seq", T.LongType()), *fields,
         T.StructField("requested_at", T.TimestampNTZType())])


CLASS_REQUESTS = _log(T.StructField("class_id", T.StringType()),
                      T.StructField("class_description", T.StringType()))
RIDER_REQUESTS = _log(T.StructField("name", T.StringType()),
                      T.StructField("class_id", T.StringType()))
SESSION_REQUESTS = _log(T.StructField("rider_id", T.LongType()),
                        T.StructField("bike_id", T.StringType()),
                        T.StructField("session_date", T.TimestampNTZType()))
LAP_REQUESTS = _log(T.StructField("rider_id", T.LongType()),
                    T.StructField("bike_id", T.StringType()),
                    T.StructField("session_date", T.TimestampNTZType()),
                    T.StructField("laps", T.IntegerType()))
RIDER_REMOVALS = _log(T.StructField("rider_id", T.LongType()),
                      T.StructField("force", T.BooleanType()))
CLASS_REMOVALS = _log(T.StructField("class_id", T.StringType()))

LOGS = {
    "class_requests": CLASS_REQUESTS,
    "rider_requests": RIDER_REQUESTS,
    "session_requests": SESSION_REQUESTS,
    "lap_requests": LAP_REQUESTS,
    "rider_removals": RIDER_REMOVALS,
    "class_removals": CLASS_REMOVALS,
}

OUTCOME = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("reason", T.StringType()),
    T.StructField("message", T.StringType()),
])

# Declared widths of the stored columns, in characters.
CLASS_ID_WIDTH = 6
CLASS_DESCRIPTION_WIDTH = 51
NAME_WIDTH = 50
BIKE_ID_WIDTH = 6
# A rider name must be longer than this, trailing spaces ignored.
NAME_MIN_LENGTH = 4
# Stored sessions must be strictly after this instant; bookings need the next day or later.
SESSION_FLOOR = "2017-09-01 00:00:00"
BOOKING_FLOOR = "2017-09-02 00:00:00"
# Fewest laps a session may record, and the laps a new booking starts with.
MIN_LAPS = 10
INITIAL_LAPS = 10
# First rider id issued to an empty riders table.
FIRST_RIDER_ID = 10
# Bike codes: three digits, brand letter, hyphen, slot letter (e.g. 042Y-P).
BIKE_BRANDS = ["H", "Y", "S"]
BIKE_SLOTS = ["A", "P"]
BIKE_CODE_PATTERN = r"^[0-9]{3}[HYS]-[AP]\z"

# Status codes of the write jobs; reasons name the failed guard or broken rule.
OK = 0
RULE_BROKEN = -100
