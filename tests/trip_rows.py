"""Small trip tables built in tests, with boundary and dirty rows."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fareway.schema import RAW_TRIP_SCHEMA

NAN = math.nan

# Columns varied per row; the rest of the raw layout is filled with constants.
BOUNDARY_COLUMNS = [
    "id", "pickup", "dropoff", "passenger_count", "trip_distance", "fare_amount",
    "tip_amount", "total_amount", "payment_type", "pulocationid", "airport_fee",
]


def ts(text: str | None) -> datetime | None:
    if text is None:
        return None
    fmt = "%Y-%m-%d %H:%M:%S.%f" if "." in text else "%Y-%m-%d %H:%M:%S"
    return datetime.strptime(text, fmt)


# Seventeen rows around the cleaning rules for month 2025-01.  Rows 1 to 6 are
# kept; each of rows 7 to 17 breaks one rule.
BOUNDARY_ROWS = [
    (1, "2025-01-01 00:00:00", "2025-01-01 00:01:00", 1.0, 1.0, 5.0, 0.0, 8.0, 1, 10, None),
    (2, "2025-01-31 23:59:59", "2025-02-01 09:59:59", 0.0, 10.0, 50.0, 0.0, 60.0, 2, 20, 1.75),
    (3, "2025-01-15 08:00:00.9", "2025-01-15 08:10:00.1", 2.0, 2.0, 10.0, 0.0, 12.0, 4, 10, NAN),
    (4, "2025-01-15 08:30:00", "2025-01-15 08:50:00", 1.0, 4.0, 15.0, 0.0, 16.0, 5, 999, 0.0),
    (5, "2025-01-15 08:30:00", "2025-01-15 08:50:00", 1.0, 4.0, 15.0, 0.0, 16.0, 5, 999, 0.0),
    (6, "2025-01-20 12:00:00", "2025-01-20 12:09:00", 1.0, 2.0, 10.0, None, 14.0, 1, 30, 0.0),
    (7, "2025-01-10 10:00:00", "2025-01-10 10:10:00", None, 1.0, 5.0, 1.0, 8.0, 1, 10, 0.0),
    (8, None, "2025-01-10 10:10:00", 1.0, 1.0, 5.0, 1.0, 8.0, 1, 10, 0.0),
    (9, "2025-01-10 10:00:00", "2025-01-10 10:10:00", 1.0, 0.0, 5.0, 1.0, 8.0, 1, 10, 0.0),
    (10, "2025-01-10 10:00:00", "2025-01-10 10:10:00", 1.0, NAN, 5.0, 1.0, 8.0, 1, 10, 0.0),
    (11, "2025-01-10 10:00:00", "2025-01-10 10:10:00", 1.0, 1.0, 0.0, 1.0, 8.0, 1, 10, 0.0),
    (12, "2025-01-10 10:00:00", "2025-01-10 10:10:00", 1.0, 1.0, 5.0, 1.0, -1.0, 1, 10, 0.0),
    (13, "2025-01-10 10:00:00.5", "2025-01-10 10:01:00.4", 1.0, 1.0, 5.0, 1.0, 8.0, 1, 10, 0.0),
    (14, "2025-01-10 10:00:00", "2025-01-10 20:00:01", 1.0, 1.0, 5.0, 1.0, 8.0, 1, 10, 0.0),
    (15, "2025-01-10 10:00:00", None, 1.0, 1.0, 5.0, 1.0, 8.0, 1, 10, 0.0),
    (16, "2025-02-01 00:00:00", "2025-02-01 00:10:00", 1.0, 1.0, 5.0, 1.0, 8.0, 1, 10, 0.0),
    (17, "2024-12-31 23:59:59", "2025-01-01 00:10:00", 1.0, 1.0, 5.0, 1.0, 8.0, 1, 10, 0.0),
]

# First rule each dropped row fails.
BOUNDARY_REJECTS = {
    7: "null_required", 8: "null_required", 9: "distance", 10: "distance", 11: "fare",
    12: "total", 13: "duration", 14: "duration", 15: "duration", 16: "month", 17: "month",
}

SOURCE_FILE = "landing/yellow/2025/yellow_tripdata_2025-01.parquet"


def boundary_trips(spark: SparkSession, source_file: str = SOURCE_FILE) -> DataFrame:
    """The boundary rows in the standard raw layout.  ``vendorid`` carries the row id."""
    rows = []
    for r in BOUNDARY_ROWS:
        values = dict(zip(BOUNDARY_COLUMNS, r))
        rows.append(
            (
                values["id"], ts(values["pickup"]), ts(values["dropoff"]),
                values["passenger_count"], values["trip_distance"], 1.0, "N",
                values["pulocationid"], 7, values["payment_type"], values["fare_amount"],
                0.5, 0.5, values["tip_amount"], 0.0, 1.0, values["total_amount"],
                2.5, values["airport_fee"], None, source_file,
            )
        )
    return spark.createDataFrame(rows, RAW_TRIP_SCHEMA)


def boundary_zones(spark: SparkSession) -> DataFrame:
    """Zones of the boundary rows: 30 has missing-value tokens for its labels."""
    return spark.createDataFrame(
        [(10, "North", "Alpha", "Core Zone"), (20, "South", "Beta", "Core Zone"),
         (30, "N/A", "N/A", "N/A")],
        "LocationID bigint, Borough string, Zone string, service_zone string",
    )
