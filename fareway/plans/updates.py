"""Jobs that work only on the months that changed since they last ran.

Each job keeps the versions of the files it has worked in (``file_versions``, a
table of the warehouse) and records them once its results are in place.  A run
that is stopped therefore repeats some months, which changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareway.operators.cleaning import DEFAULT_RULES, CleaningRules, clean_trips
from fareway.operators.model import fact_rows
from fareway.operators.sums import monthly_sums
from fareway.plans.warehouse import Warehouse
from fareway.schema import FACT_SCHEMA, SUMS_SCHEMA, VERSIONS_SCHEMA
from fareway.sources.trips import read_trip_table, union_trip_layouts, with_source_month
from fareway.sources.versions import MONTH_PARTITION, file_versions

VERSIONS = "file_versions"
SUMS = "dashboard_sums"


def _recorded(warehouse: Warehouse, job: str) -> dict[str, str]:
    """The version of each month that a job has worked in: a row per month."""
    warehouse.create(VERSIONS, VERSIONS_SCHEMA, "job")
    return dict(warehouse.table(VERSIONS).where(F.col("job") == job).select("month", "version").collect())


def _record(warehouse: Warehouse, job: str, versions: dict[str, str]) -> None:
    rows = [(job, month, version) for month, version in versions.items()]
    if rows:
        warehouse.replace_partitions(VERSIONS, warehouse.spark.createDataFrame(rows, VERSIONS_SCHEMA), "job")
    else:
        warehouse.drop_partitions(VERSIONS, [(job,)], "job")


def _month_rows(warehouse: Warehouse) -> dict[str, int]:
    """Fact rows of each month, counted from the files' footers."""
    return dict(warehouse.fact().groupBy("pickup_month").count().collect())


def load_changed_files(warehouse: Warehouse, path: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Bring ``fact_trips`` up to date with the monthly files under a folder or pattern.

    A month whose files were added, rewritten or removed in part since the last run
    is loaded anew and replaces what the table held of it; the files of other months
    are not read and their partitions keep their files.  Each file is read with the
    layout it has.  A month is either old or new at any time, and a run that is
    stopped is completed by the next.

    Returns ``month``, ``status`` ('new', 'changed' or 'unchanged'), ``rows_before``
    and ``rows_after`` for every month with a file.
    """
    spark, job = warehouse.spark, "load_changed_files"
    warehouse.create(warehouse.FACT, FACT_SCHEMA, "pickup_month")
    known, before = _recorded(warehouse, job), _month_rows(warehouse)
    files = {r.month: r for r in file_versions(spark, path).collect()}  # a row per month
    due = sorted(month for month, own in files.items() if known.get(month) != own.version)
    if due:
        raw = [with_source_month(read_trip_table(spark, p)) for month in due for p in files[month].paths]
        rows = fact_rows(clean_trips(union_trip_layouts(raw), rules=rules))
        written = warehouse.replace_partitions(warehouse.FACT, rows, "pickup_month")
        emptied = warehouse.partitions(warehouse.FACT) & {(m,) for m in due} - written
        warehouse.drop_partitions(warehouse.FACT, emptied, "pickup_month")
        _record(warehouse, job, known | {month: files[month].version for month in due})
    after = _month_rows(warehouse)
    outcome = [
        (m, "unchanged" if m not in due else "changed" if m in known or m in before else "new", before.get(m, 0), after.get(m, 0))
        for m in sorted(files)
    ]
    return spark.createDataFrame(outcome, "month string, status string, rows_before bigint, rows_after bigint")


def refresh_dashboard_sums(warehouse: Warehouse) -> DataFrame:
    """Renew ``dashboard_sums`` for the months whose trips changed, and return the table.

    Months are compared by the files of their ``fact_trips`` partitions; only those
    that differ from the last refresh are read and rewritten, and months without
    trips lose their sums.  ``operators.sums.sections_from_sums`` answers the
    dashboard from the table.
    """
    spark, job = warehouse.spark, "refresh_dashboard_sums"
    warehouse.create(SUMS, SUMS_SCHEMA, "pickup_month")
    known, held = _recorded(warehouse, job), warehouse.fact_months()
    files = dict(file_versions(spark, warehouse.location(warehouse.FACT), MONTH_PARTITION).select("month", "version").collect())
    current = {month: files.get(month, "") for month in held}
    due = sorted(month for month in held if known.get(month) != current[month])
    if due:
        sums = monthly_sums(warehouse.fact().where(F.col("pickup_month").isin(due)))
        written = warehouse.replace_partitions(SUMS, sums, "pickup_month")
        due = [month for month in due if (month,) not in written]
    gone = warehouse.partitions(SUMS) - {(month,) for month in set(held) - set(due)}
    warehouse.drop_partitions(SUMS, gone, "pickup_month")
    if current != known:
        _record(warehouse, job, current)
    return warehouse.table(SUMS).select(*SUMS_SCHEMA.fieldNames())
