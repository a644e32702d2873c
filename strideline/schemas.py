"""Declared schemas of the three telemetry feeds and the validation rule names."""

from pyspark.sql import types as T

CUSTOMERS_SCHEMA = T.StructType(
    [
        T.StructField("customerName", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("birthDay", T.StringType()),
        T.StructField("serialNumber", T.StringType()),
        T.StructField("registrationDate", T.LongType()),
        T.StructField("lastUpdateDate", T.LongType()),
        T.StructField("shareWithResearchAsOfDate", T.LongType()),
        T.StructField("shareWithPublicAsOfDate", T.LongType()),
        T.StructField("shareWithFriendsAsOfDate", T.LongType()),
    ]
)

ACCELEROMETER_SCHEMA = T.StructType(
    [
        T.StructField("user", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("z", T.DoubleType()),
    ]
)

STEP_TRAINER_SCHEMA = T.StructType(
    [
        T.StructField("sensorReadingTime", T.StringType()),
        T.StructField("serialNumber", T.StringType()),
        T.StructField("distanceFromObject", T.IntegerType()),
    ]
)

FEED_SCHEMAS = {
    "customers": CUSTOMERS_SCHEMA,
    "accelerometer": ACCELEROMETER_SCHEMA,
    "step_trainer": STEP_TRAINER_SCHEMA,
}

# Validation rules in the order they are applied; a reading is charged to the
# first rule it fails.
REJECT_REASONS = (
    "null_axis",
    "out_of_range",
    "duplicate",
    "no_consent",
    "null_event_ts",
    "pre_consent",
)

AXES = ("x", "y", "z")
DEFAULT_MIN_G = -5.0
DEFAULT_MAX_G = 5.0

CURATED_COLUMNS = (
    "email",
    "customerName",
    "birthDay_date",
    "serialNumber",
    "event_ts",
    "x",
    "y",
    "z",
    "distanceFromObject",
)
