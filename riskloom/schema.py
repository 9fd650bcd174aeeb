"""Column lists and schemas of the transaction data model."""

from __future__ import annotations

from pyspark.sql import types as T

# The 23 fields of a transaction line, in file and message order.
HISTORY_FIELDS: list[tuple[str, T.DataType]] = [
    ("idx", T.LongType()),
    ("trans_date_trans_time", T.StringType()),
    ("cc_num", T.StringType()),
    ("merchant", T.StringType()),
    ("category", T.StringType()),
    ("amt", T.DoubleType()),
    ("first", T.StringType()),
    ("last", T.StringType()),
    ("gender", T.StringType()),
    ("street", T.StringType()),
    ("city", T.StringType()),
    ("state", T.StringType()),
    ("zip", T.StringType()),
    ("lat", T.DoubleType()),
    ("long", T.DoubleType()),
    ("city_pop", T.LongType()),
    ("job", T.StringType()),
    ("dob", T.StringType()),
    ("trans_num", T.StringType()),
    ("unix_time", T.LongType()),
    ("merch_lat", T.DoubleType()),
    ("merch_long", T.DoubleType()),
    ("is_fraud", T.IntegerType()),
]
HISTORY_COLUMNS = [name for name, _ in HISTORY_FIELDS]
HISTORY_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in HISTORY_FIELDS])

# The 22 transaction fields that serving keeps (the label is dropped).
TRANSACTION_COLUMNS = HISTORY_COLUMNS[:-1]

# Types of the transaction fields once parsed and stored.
TYPED_TRANSACTION_FIELDS: list[tuple[str, T.DataType]] = [
    (n, {"trans_date_trans_time": T.TimestampNTZType(), "dob": T.DateType()}.get(n, t))
    for n, t in HISTORY_FIELDS[:-1]
]

# The stored predictions table as the dashboards read it.
PREDICTION_COLUMNS = TRANSACTION_COLUMNS + ["fraud_probability", "fraud_prediction", "inserted_at"]

NUMERIC_INPUTS = [
    "age", "hour", "day_of_week", "is_night", "is_weekend",
    "log_amt", "log_city_pop", "log_distance", "tx_count_user", "amt_mean_user",
]
CATEGORICAL_INPUTS = ["gender", "category", "state", "job"]
LABEL = "is_fraud"

# Feature columns that the live scorer stores next to the transaction fields.
SERVING_FEATURE_COLUMNS = [
    "age", "hour", "day_of_week", "is_night", "is_weekend", "distance_user_to_merch",
    "log_amt", "log_city_pop", "log_distance", "user_id", "tx_count_user", "amt_mean_user",
]
SCORED_COLUMNS = (TRANSACTION_COLUMNS + SERVING_FEATURE_COLUMNS
                  + ["fraud_probability", "fraud_prediction", "inserted_at"])

MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("timestampType", T.IntegerType()),
])

# Stored SQL types of the scored rows (columns not listed are strings).
STORED_TYPES = {
    "idx": "BIGINT", "trans_date_trans_time": "TIMESTAMP_NTZ", "amt": "DOUBLE", "lat": "DOUBLE",
    "long": "DOUBLE", "city_pop": "BIGINT", "dob": "DATE", "unix_time": "BIGINT",
    "merch_lat": "DOUBLE", "merch_long": "DOUBLE", "age": "BIGINT", "hour": "BIGINT",
    "day_of_week": "INT", "is_night": "INT", "is_weekend": "INT",
    "distance_user_to_merch": "DOUBLE", "log_amt": "DOUBLE", "log_city_pop": "DOUBLE",
    "log_distance": "DOUBLE", "tx_count_user": "INT", "amt_mean_user": "DOUBLE",
    "fraud_probability": "DOUBLE", "fraud_prediction": "INT", "inserted_at": "TIMESTAMP_NTZ",
}


def ddl(columns: list[str]) -> str:
    """A DDL column list for stored columns."""
    return ", ".join(f"`{c}` {STORED_TYPES.get(c, 'STRING')}" for c in columns)
