"""Declared schemas of the service's tables and the defaults of its rules."""

from pyspark.sql import types as T

REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

MESSAGES = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("producer", T.StringType()),
    T.StructField("payload", T.BinaryType()),
])

DELIVERIES = T.StructType([
    T.StructField("delivery_id", T.LongType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("message_id", T.StringType()),
    T.StructField("delivered_at", T.TimestampType()),
    T.StructField("payload", T.BinaryType()),
])

LANDINGS = T.StructType([
    T.StructField("delivery_id", T.LongType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("landed_at", T.TimestampType()),
])

LEDGER = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("processed_at", T.TimestampType()),
    T.StructField("expires_at", T.TimestampType()),
])

# The five fields of an imaging event, in declared order.
EVENT_FIELDS = ("patient_id", "modality", "study_date", "slice_thickness", "device_id")
STRING_FIELDS = ("patient_id", "study_date", "device_id")

# Allowed modality codes, matched exactly.
MODALITIES = ("CT", "MRI", "US")

# Lifetime of a dedup mark: 24 hours.
TTL_SECONDS = 86_400

# Keys a delivered event must carry to be processed.
REQUIRED_KEYS = ("patient_id", "modality")

# Attempts after which a failing delivery is dead-lettered.
MAX_ATTEMPTS = 5

OUTCOME_SCHEMA = "delivery_id bigint, attempt int, message_id string, event_id string, id_generated boolean, outcome string, acked boolean"
