"""Column names and schemas shared by every layer of the brewery directory."""

from pyspark.sql import types as T

# The 16 fields of a source record, in source column order.
SOURCE_COLUMNS = [
    "id", "name", "brewery_type", "address_1", "address_2", "address_3",
    "city", "state_province", "postal_code", "country", "longitude",
    "latitude", "phone", "website_url", "state", "street",
]
DOUBLE_COLUMNS = ("longitude", "latitude")

# Audit columns stamped on every raw (bronze) row, and the load key.
AUDIT_COLUMNS = ["line_created_at", "line_updated_at"]
LOAD = "load_id"
RAW_COLUMNS = SOURCE_COLUMNS + AUDIT_COLUMNS + [LOAD]

# Curated (silver) table: partition columns and its audit column.
LOCATION_COLUMNS = ["country", "state", "city"]
SILVER_AUDIT = "silver_created_at"
SILVER_COLUMNS = SOURCE_COLUMNS + [SILVER_AUDIT]

# Summary (gold) table.
SUMMARY_KEYS = ["country", "state", "city", "brewery_type"]
SUMMARY_MEASURE = "brewery_count"
GOLD_AUDIT = "updated_at"
GOLD_COLUMNS = SUMMARY_KEYS + [SUMMARY_MEASURE, GOLD_AUDIT]

# Value written into missing locations of the curated layer.
UNKNOWN = "unknown"

# Shortest valid id or name, counted in Unicode code points.
MIN_KEY_LENGTH = 2

SOURCE_SCHEMA = T.StructType(
    [
        T.StructField(c, T.DoubleType() if c in DOUBLE_COLUMNS else T.StringType(), True)
        for c in SOURCE_COLUMNS
    ]
)

RAW_SCHEMA = T.StructType(
    SOURCE_SCHEMA.fields
    + [
        T.StructField("line_created_at", T.TimestampType(), True),
        T.StructField("line_updated_at", T.TimestampType(), True),
        T.StructField(LOAD, T.LongType(), True),
    ]
)

# Position keys of a record inside the fetched pages.
PAGE_KEYS = ["shard_id", "load_id", "attempt", "page"]
ATTEMPT_KEYS = ["shard_id", "load_id", "attempt"]

# Spark type names for the declared_fields.data_type values.
DECLARED_TYPES = {"string": T.StringType(), "double": T.DoubleType()}
