"""Column names and types of the raw trip layout, the stage and the star schema."""

from __future__ import annotations

from pyspark.sql import types as T

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

# Raw yellow-trip columns after lower-casing, with the types every layout is
# brought to.  Older layouts store ids and passenger counts as bigint; the
# casts keep values unchanged and fail on overflow (ANSI mode).
RAW_TRIP_SCHEMA = T.StructType(
    [
        T.StructField("vendorid", T.IntegerType()),
        T.StructField(PICKUP, T.TimestampNTZType()),
        T.StructField(DROPOFF, T.TimestampNTZType()),
        T.StructField("passenger_count", T.DoubleType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("ratecodeid", T.DoubleType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("pulocationid", T.IntegerType()),
        T.StructField("dolocationid", T.IntegerType()),
        T.StructField("payment_type", T.LongType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("airport_fee", T.DoubleType()),
        T.StructField("cbd_congestion_fee", T.DoubleType()),
        T.StructField("source_file", T.StringType()),
    ]
)

RAW_TRIP_COLUMNS = [f.name for f in RAW_TRIP_SCHEMA.fields]

# Surcharges whose nulls mean "not charged" and are stored as 0.
FEE_COLUMNS = ["congestion_surcharge", "airport_fee", "cbd_congestion_fee"]

# The cleaned stage: every raw column plus the month of the delivering file.
STAGE_SCHEMA = T.StructType(
    RAW_TRIP_SCHEMA.fields + [T.StructField("source_month", T.StringType())]
)

# Rows cleaning dropped: the raw columns, the first rule failed, the month.
REJECTS_SCHEMA = T.StructType(
    RAW_TRIP_SCHEMA.fields
    + [
        T.StructField("reject_rule", T.StringType()),
        T.StructField("source_month", T.StringType()),
    ]
)

# The stage of all fleets: every column that a layout is known to bring, in the
# widest type it comes in; partitioned by fleet and source month.
FLEET_SCHEMA = T.StructType(
    [
        T.StructField("fleet", T.StringType()),
        T.StructField("vendorid", T.LongType()),
        T.StructField("pickup_datetime", T.TimestampNTZType()),
        T.StructField("dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.DoubleType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("ratecodeid", T.DoubleType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("pulocationid", T.LongType()),
        T.StructField("dolocationid", T.LongType()),
        T.StructField("payment_type", T.DoubleType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("ehail_fee", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("trip_type", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("airport_fee", T.DoubleType()),
        T.StructField("cbd_congestion_fee", T.DoubleType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("source_month", T.StringType()),
    ]
)

# fact_trips: the fifteen loaded columns, then the partition column.
FACT_SCHEMA = T.StructType(
    [
        T.StructField("vendorid", T.IntegerType()),
        T.StructField(PICKUP, T.TimestampNTZType()),
        T.StructField(DROPOFF, T.TimestampNTZType()),
        T.StructField("passenger_count", T.DoubleType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("ratecode_id", T.DoubleType()),
        T.StructField("pulocationid", T.IntegerType()),
        T.StructField("dolocationid", T.IntegerType()),
        T.StructField("payment_type_id", T.LongType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("airport_fee", T.DoubleType()),
        T.StructField("pickup_month", T.StringType()),
    ]
)

FACT_COLUMNS = [f.name for f in FACT_SCHEMA.fields]
FACT_EXPORT_COLUMNS = FACT_COLUMNS[:-1]
FACT_EXPORT_SCHEMA = T.StructType(FACT_SCHEMA.fields[:-1])

# dashboard_sums: measures of each month's trips by day of the month, hour and zone of pickup.
SUMS_SCHEMA = T.StructType(
    [
        T.StructField("pickup_month", T.StringType()),
        T.StructField("grain", T.StringType()),
        T.StructField("member", T.IntegerType()),
        T.StructField("trips", T.LongType()),
        T.StructField("total_revenue", T.DoubleType()),
        T.StructField("total_minutes", T.DoubleType()),
        T.StructField("incidents", T.LongType()),
        T.StructField("cost_per_mile_sum", T.DoubleType()),
    ]
)

# file_versions: the state of the files that a job has worked in, month by month.
VERSIONS_SCHEMA = T.StructType(
    [
        T.StructField("job", T.StringType()),
        T.StructField("month", T.StringType()),
        T.StructField("version", T.StringType()),
    ]
)

ZONE_DIM_SCHEMA = T.StructType(
    [
        T.StructField("location_id", T.IntegerType()),
        T.StructField("borough", T.StringType()),
        T.StructField("zone_name", T.StringType()),
        T.StructField("service_zone", T.StringType()),
    ]
)

PAYMENT_DIM_SCHEMA = T.StructType(
    [
        T.StructField("payment_type_id", T.LongType()),
        T.StructField("payment_description", T.StringType()),
    ]
)

RATECODE_DIM_SCHEMA = T.StructType(
    [
        T.StructField("ratecode_id", T.DoubleType()),
        T.StructField("ratecode_description", T.StringType()),
    ]
)


def ddl(schema: T.StructType) -> str:
    """Column list of a schema as SQL DDL, e.g. for CREATE TABLE."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
