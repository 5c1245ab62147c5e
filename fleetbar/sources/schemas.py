"""Fixed schemas of the input tables; nothing is inferred at read time."""

from pyspark.sql import types as T

CAPTURES = T.StructType([
    T.StructField("capture_id", T.LongType()),
    T.StructField("host_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("probe", T.StringType()),
    T.StructField("body", T.StringType()),
])

HOSTS = T.StructType([
    T.StructField("host_id", T.LongType()),
    T.StructField("hostname", T.StringType()),
    T.StructField("site_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("os_release", T.StringType()),
    T.StructField("enrolled_at", T.TimestampType()),
    T.StructField("retired_at", T.TimestampType()),
])

SITES = T.StructType([
    T.StructField("site_id", T.LongType()),
    T.StructField("site_name", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("tz", T.StringType()),
    T.StructField("elevation_m", T.IntegerType()),
])

WEATHER_REPLIES = T.StructType([
    T.StructField("reply_id", T.LongType()),
    T.StructField("site_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("kind", T.StringType()),
    T.StructField("body", T.StringType()),
])

TREES = T.StructType([
    T.StructField("tree_id", T.LongType()),
    T.StructField("host_id", T.LongType()),
    T.StructField("taken_at", T.TimestampType()),
    T.StructField("doc", T.StringType()),
])

SPACE = T.StructType([
    T.StructField("num", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("focused", T.BooleanType()),
    T.StructField("visible", T.BooleanType()),
    T.StructField("output", T.StringType()),
])

WORKSPACES = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("host_id", T.LongType()),
    T.StructField("taken_at", T.TimestampType()),
    T.StructField("spaces", T.ArrayType(SPACE)),
])

BLOCK_SETTINGS = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("host_id", T.LongType()),
    T.StructField("changed_at", T.TimestampType()),
    T.StructField("block", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("interval_s", T.IntegerType()),
    T.StructField("instance", T.StringType()),
    T.StructField("warn", T.DoubleType()),
    T.StructField("crit", T.DoubleType()),
    T.StructField("unit", T.StringType()),
])

BATTERY_LOG = T.StructType([
    T.StructField("report_id", T.LongType()),
    T.StructField("host_id", T.LongType()),
    T.StructField("taken_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

TABLES = {
    "captures": CAPTURES,
    "hosts": HOSTS,
    "sites": SITES,
    "weather_replies": WEATHER_REPLIES,
    "trees": TREES,
    "workspaces": WORKSPACES,
    "block_settings": BLOCK_SETTINGS,
    "battery_log": BATTERY_LOG,
}
