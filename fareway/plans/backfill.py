"""Clean and load the twelve monthly files of one year, month by month.

Each month is cleaned against its own month and staged by its own Spark job,
so a missing or unreadable month fails alone and is reported, not fatal.
The staged months are then published in order: the first one replaces every
earlier fact row (and writes the static dimensions), later ones add theirs.  The
zone dimension is loaded last.  Publishing a month replaces whatever the table or
its folder holds of it, so a rerun after a stop ends with the same fact table.  If no month can be staged the job fails
before touching the fact table.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.operators.cleaning import DEFAULT_RULES, CleaningRules, clean_trips
from fareway.operators.model import fact_rows
from fareway.plans.warehouse import Warehouse

OUTCOME_SCHEMA = "month string, status string, rows bigint, error string"


class MonthSourceMissing(LookupError):
    """No trip file exists for a month."""


@dataclass
class MonthOutcome:
    month: str
    status: str
    rows: int | None
    error: str | None


class FileMonthSource:
    """Monthly trip files named by a pattern with a ``{month}`` placeholder,
    e.g. ``'s3://bucket/yellow/yellow_tripdata_{month}.parquet'``."""

    def __init__(self, spark: SparkSession, pattern: str):
        self.spark = spark
        self.pattern = pattern

    def __call__(self, month: str) -> DataFrame:
        from fareway.sources.trips import read_trip_files

        return read_trip_files(self.spark, [self.pattern.format(month=month)])


class TableMonthSource:
    """Months of a combined trip table: month M is the rows whose
    ``source_file`` names M.  The months present are found once, by one
    aggregate over the file names; a file name without a month belongs to no
    month, so it cannot fail the months that have one."""

    def __init__(self, raw: DataFrame):
        from fareway.sources.trips import with_source_month

        self.raw = with_source_month(raw, strict=False)
        self._present: set[str] | None = None

    def __call__(self, month: str) -> DataFrame:
        if self._present is None:
            self._present = {
                r[0]
                for r in self.raw.select("source_month").distinct().collect()
                if r[0] is not None
            }
        if month not in self._present:
            raise MonthSourceMissing(f"no trip file for {month}")
        # The file-name test reaches the Parquet reader as a pushed filter.
        return self.raw.where(
            F.col("source_file").endswith(f"{month}.parquet")
            & (F.col("source_month") == month)
        )


def backfill_year(
    warehouse: Warehouse,
    year: int,
    month_source: Callable[[str], DataFrame],
    zones: DataFrame | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Load the year's months that clean; return one outcome row per month.

    Outcome columns: month 'YYYY-MM', status 'loaded' or 'failed', rows (fact
    rows loaded, null if failed) and error (null if loaded).
    """
    spark = warehouse.spark
    months = [f"{int(year):04d}-{m:02d}" for m in range(1, 13)]
    outcomes: dict[str, MonthOutcome] = {}
    staged: list[str] = []
    for month in months:
        try:
            clean = clean_trips(month_source(month), expected_month=month, rules=rules)
            warehouse.stage_month(clean, month)
            staged.append(month)
        except Exception as exc:
            outcomes[month] = MonthOutcome(month, "failed", None, _message(exc))

    if not staged:
        raise RuntimeError(f"no month of {year} could be cleaned; fact_trips left unchanged")

    loaded = 0
    for month in staged:
        try:
            clean = warehouse.stage([month])
            if not loaded:
                warehouse.write_static_dimensions()
                warehouse.load_fact(fact_rows(clean), "replace")
            else:
                warehouse.reload_month(fact_rows(clean), month)
            outcomes[month] = MonthOutcome(month, "loaded", clean.count(), None)
            loaded += 1
        except Exception as exc:
            outcomes[month] = MonthOutcome(month, "failed", None, _message(exc))

    if loaded == 0:
        raise RuntimeError(f"no month of {year} could be loaded")
    if zones is not None:
        warehouse.load_zones(zones)
    return spark.createDataFrame(
        [(o.month, o.status, o.rows, o.error) for o in (outcomes[m] for m in months)],
        OUTCOME_SCHEMA,
    )


def _message(exc: Exception) -> str:
    return f"{type(exc).__name__}: {exc}"
