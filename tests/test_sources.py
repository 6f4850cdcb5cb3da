"""Readers: zone lookup files and trip files of drifting layouts."""

from __future__ import annotations

import os
from collections import Counter

from fareway.sources.trips import read_trip_files, union_trip_layouts, with_source_month
from fareway.sources.zones import read_zone_csv


def test_zone_csv_headers_and_missing_tokens(spark, scratch):
    path = os.path.join(scratch, "zones.csv")
    # Made up for the test: a zone lookup with padded, upper-cased headers.
    with open(path, "w") as fh:
        fh.write(" LocationID ,BOROUGH, Zone ,Service_Zone\n")
        fh.write("1,North,Alpha,Core Zone\n")
        fh.write("2,N/A,NA,\n")
        fh.write("3, N/A ,null,Airports\n")
        fh.write("3, N/A ,null,Airports\n")
    rows = sorted(read_zone_csv(spark, path).collect())
    assert [tuple(r) for r in rows] == [
        (1, "North", "Alpha", "Core Zone"),
        (2, None, None, None),
        (3, " N/A ", None, "Airports"),
        (3, " N/A ", None, "Airports"),
    ]


def test_layouts_with_different_types_and_names_combine(spark, scratch):
    a = spark.createDataFrame(
        [(1, 2, 0.5)], "VendorID bigint, passenger_count bigint, airport_fee double"
    )
    b = spark.createDataFrame(
        [(2, 1.0, 1.25, 0.75)],
        "VendorID int, passenger_count double, Airport_fee double, cbd_congestion_fee double",
    )
    a.write.parquet(f"{scratch}/old/yellow_tripdata_2022-01.parquet")
    b.write.parquet(f"{scratch}/new/yellow_tripdata_2025-01.parquet")
    old = with_source_month(read_trip_files(spark, [f"{scratch}/old/yellow_tripdata_2022-01.parquet"]))
    new = with_source_month(read_trip_files(spark, [f"{scratch}/new/yellow_tripdata_2025-01.parquet"]))
    both = union_trip_layouts([old, new])
    got = Counter(
        (r.vendorid, r.passenger_count, r.airport_fee, r.cbd_congestion_fee, r.source_month)
        for r in both.collect()
    )
    assert got == Counter({(1, 2.0, 0.5, None, "2022-01"): 1, (2, 1.0, 1.25, 0.75, "2025-01"): 1})
    assert dict(both.dtypes)["passenger_count"] == "double" and dict(both.dtypes)["vendorid"] == "int"
