"""Each job against the SQL statement of its result, run by DuckDB over the same tables.

Runs on the smallest folder and on the folder of odd rows (nulls, repeated
rows, repeated keys).  Floats compare to nine significant digits, since sums
in another order may differ in the last bits.
"""

from __future__ import annotations

import math
from collections import Counter

import duckdb
import pytest

from fareway.plans import dashboard_jobs, profiling_jobs, warehouse_jobs

TABLES = ["yellow_trips", "yellow_trips_2022", "green_trips", "zone_lookup"]

JOBS = {
    "available_months": (dashboard_jobs.available_months, dashboard_jobs.AVAILABLE_MONTHS_SQL),
    "period_summary": (dashboard_jobs.period_summary, dashboard_jobs.PERIOD_SUMMARY_SQL),
    "daily_trips": (dashboard_jobs.daily_trips, dashboard_jobs.DAILY_TRIPS_SQL),
    "avg_trip_minutes": (dashboard_jobs.avg_trip_minutes, dashboard_jobs.AVG_TRIP_MINUTES_SQL),
    "incidence_rate": (dashboard_jobs.incidence_rate, dashboard_jobs.INCIDENCE_RATE_SQL),
    "cost_per_mile_by_hour": (
        dashboard_jobs.cost_per_mile_by_hour,
        dashboard_jobs.COST_PER_MILE_BY_HOUR_SQL,
    ),
    "kpi_summary": (dashboard_jobs.kpi_summary, dashboard_jobs.KPI_SUMMARY_SQL),
    "monthly_kpis": (dashboard_jobs.monthly_kpis, dashboard_jobs.MONTHLY_KPIS_SQL),
    "formatted_kpis": (dashboard_jobs.formatted_kpis, dashboard_jobs.FORMATTED_KPIS_SQL),
    "zone_revenue": (dashboard_jobs.zone_revenue, dashboard_jobs.ZONE_REVENUE_SQL),
    "top_zones_by_revenue": (
        dashboard_jobs.top_zones_by_revenue,
        dashboard_jobs.TOP_ZONES_BY_REVENUE_SQL,
    ),
    "top_zones_labeled": (dashboard_jobs.top_zones_labeled, dashboard_jobs.TOP_ZONES_LABELED_SQL),
    "top_zones_fallback": (
        dashboard_jobs.top_zones_fallback,
        dashboard_jobs.TOP_ZONES_FALLBACK_SQL,
    ),
    "top_zones_by_month": (
        dashboard_jobs.top_zones_by_month,
        dashboard_jobs.TOP_ZONES_BY_MONTH_SQL,
    ),
    "trips_with_pickup_zone": (
        dashboard_jobs.trips_with_pickup_zone,
        dashboard_jobs.TRIPS_WITH_PICKUP_ZONE_SQL,
    ),
    "payment_type_summary": (
        dashboard_jobs.payment_type_summary,
        dashboard_jobs.PAYMENT_TYPE_SUMMARY_SQL,
    ),
    "ratecode_summary": (dashboard_jobs.ratecode_summary, dashboard_jobs.RATECODE_SUMMARY_SQL),
    "clean_month": (warehouse_jobs.clean_month, warehouse_jobs.CLEAN_MONTH_SQL),
    "cleaning_rejects": (warehouse_jobs.cleaning_rejects, warehouse_jobs.CLEANING_REJECTS_SQL),
    "load_star_replace": (warehouse_jobs.load_star_replace, warehouse_jobs.LOAD_STAR_REPLACE_SQL),
    "load_star_append": (warehouse_jobs.load_star_append, warehouse_jobs.LOAD_STAR_APPEND_SQL),
    "load_zone_dimension": (
        warehouse_jobs.load_zone_dimension,
        warehouse_jobs.LOAD_ZONE_DIMENSION_SQL,
    ),
    "multi_year_fact": (warehouse_jobs.multi_year_fact, warehouse_jobs.MULTI_YEAR_FACT_SQL),
    "delete_fact_year": (warehouse_jobs.delete_fact_year, warehouse_jobs.DELETE_FACT_YEAR_SQL),
    "cluster_fact_table": (
        warehouse_jobs.cluster_fact_table,
        warehouse_jobs.CLUSTER_FACT_TABLE_SQL,
    ),
    "export_fact_csv": (warehouse_jobs.export_fact_csv, warehouse_jobs.EXPORT_FACT_CSV_SQL),
    "stream_trip_files_to_fact": (
        warehouse_jobs.stream_trip_files_to_fact,
        warehouse_jobs.STREAM_TRIP_FILES_TO_FACT_SQL,
    ),
    "zone_flows": (dashboard_jobs.zone_flows, dashboard_jobs.ZONE_FLOWS_SQL),
    "reset_tables": (warehouse_jobs.reset_tables, warehouse_jobs.RESET_TABLES_SQL),
    "stage_all_fleets": (warehouse_jobs.stage_all_fleets, warehouse_jobs.STAGE_ALL_FLEETS_SQL),
    "fleet_share_by_zone": (dashboard_jobs.fleet_share_by_zone, dashboard_jobs.FLEET_SHARE_BY_ZONE_SQL),
    "peak_cabs_by_hour": (dashboard_jobs.peak_cabs_by_hour, dashboard_jobs.PEAK_CABS_BY_HOUR_SQL),
    "star_key_check": (warehouse_jobs.star_key_check, warehouse_jobs.STAR_KEY_CHECK_SQL),
    "row_count_audit": (profiling_jobs.row_count_audit, profiling_jobs.ROW_COUNT_AUDIT_SQL),
    "cleaning_funnel": (profiling_jobs.cleaning_funnel, profiling_jobs.CLEANING_FUNNEL_SQL),
    "late_trip_counts": (profiling_jobs.late_trip_counts, profiling_jobs.LATE_TRIP_COUNTS_SQL),
    "union_trip_months": (profiling_jobs.union_trip_months, profiling_jobs.UNION_TRIP_MONTHS_SQL),
    "shape_profile": (profiling_jobs.shape_profile, profiling_jobs.SHAPE_PROFILE_SQL),
    "schema_drift_yellow": (
        profiling_jobs.schema_drift_yellow,
        profiling_jobs.SCHEMA_DRIFT_YELLOW_SQL,
    ),
    "schema_drift_green_years": (
        profiling_jobs.schema_drift_green_years,
        profiling_jobs.SCHEMA_DRIFT_GREEN_YEARS_SQL,
    ),
}

FOLDERS = ["sf0.001", "odd"]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.9g}")
    return v


def _bag(rows):
    return Counter(tuple(_norm(x) for x in r) for r in rows)


@pytest.fixture(scope="module")
def duck():
    return {}


def _duck_for(data_root, folder, cache):
    if folder not in cache:
        con = duckdb.connect()
        for t in TABLES:
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_root}/{folder}/{t}.parquet')")
        cache[folder] = con
    return cache[folder]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_result_sql(spark, data_root, duck, folder, name):
    job, sql = JOBS[name]
    df = job(spark, f"{data_root}/{folder}")
    got = df.collect()
    con = _duck_for(data_root, folder, duck)
    rel = con.sql(sql)
    assert df.columns == list(rel.columns)
    assert _bag(got) == _bag(rel.fetchall())
