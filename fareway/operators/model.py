"""The star schema: fact rows from cleaned trips and the static dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.functions.months import month_key
from fareway.functions.timecols import truncate_to_second
from fareway.schema import (
    DROPOFF,
    FACT_SCHEMA,
    PAYMENT_DIM_SCHEMA,
    PICKUP,
    RATECODE_DIM_SCHEMA,
)

# Payment type codes and their descriptions.
PAYMENT_TYPES = [
    (1, "Credit card"),
    (2, "Cash"),
    (3, "No charge"),
    (4, "Dispute"),
    (5, "Unknown"),
    (6, "Voided trip"),
]

# Rate codes (stored as doubles in the trip files) and their descriptions.
RATE_CODES = [
    (1.0, "Standard rate"),
    (2.0, "JFK"),
    (3.0, "Newark"),
    (4.0, "Nassau/Westchester"),
    (5.0, "Negotiated fare"),
    (6.0, "Group ride"),
]

# Fact column -> cleaned source column.
_FACT_SOURCES = {
    "vendorid": "vendorid",
    "passenger_count": "passenger_count",
    "trip_distance": "trip_distance",
    "ratecode_id": "ratecodeid",
    "pulocationid": "pulocationid",
    "dolocationid": "dolocationid",
    "payment_type_id": "payment_type",
    "fare_amount": "fare_amount",
    "tip_amount": "tip_amount",
    "tolls_amount": "tolls_amount",
    "total_amount": "total_amount",
    "congestion_surcharge": "congestion_surcharge",
    "airport_fee": "airport_fee",
}

# Surcharges a layout may lack entirely; such a layout loads them as 0, the
# value their nulls get in cleaning.
_ZERO_WHEN_ABSENT = {"congestion_surcharge", "airport_fee"}


def fact_rows(clean: DataFrame) -> DataFrame:
    """Shape cleaned trips as ``fact_trips`` rows.

    Pickup and dropoff are cut to the whole second (after cleaning, so the
    duration rule saw the exact times); ``pickup_month`` is the partition key.
    A layout lacking any other fact column is an error.
    """
    present = set(clean.columns)
    missing = [
        src
        for src in list(_FACT_SOURCES.values()) + [PICKUP, DROPOFF]
        if src not in present and src not in _ZERO_WHEN_ABSENT
    ]
    if missing:
        raise ValueError(f"cleaned trips lack fact columns: {missing}")
    cols = []
    for field in FACT_SCHEMA.fields:
        name = field.name
        if name in (PICKUP, DROPOFF):
            cols.append(truncate_to_second(name).alias(name))
        elif name == "pickup_month":
            cols.append(month_key(PICKUP).alias(name))
        elif _FACT_SOURCES[name] in present:
            source = _FACT_SOURCES[name]
            cols.append(F.expr(f"CAST(`{source}` AS {field.dataType.simpleString()})").alias(name))
        else:
            cols.append(F.expr(f"CAST(0 AS {field.dataType.simpleString()})").alias(name))
    return clean.select(*cols)


def payment_type_dim(spark: SparkSession) -> DataFrame:
    """``dim_payment_type``: six literal rows."""
    return spark.createDataFrame(PAYMENT_TYPES, PAYMENT_DIM_SCHEMA)


def ratecode_dim(spark: SparkSession) -> DataFrame:
    """``dim_ratecode``: six literal rows with a double key."""
    return spark.createDataFrame(RATE_CODES, RATECODE_DIM_SCHEMA)
