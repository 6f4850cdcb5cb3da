"""Dashboard questions on boundary rows and against brute-force answers."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from fareway.operators import analytics
from fareway.operators.cleaning import clean_trips
from fareway.functions.months import validate_months
from fareway.operators.joins import enrich_pickup_zone
from fareway.operators.model import fact_rows
from fareway.sources.folder import TripFolder
from fareway.sources.zones import normalize_zone_lookup
from tests.trip_rows import boundary_trips, boundary_zones


@pytest.fixture()
def fact(spark):
    return fact_rows(clean_trips(boundary_trips(spark)))


@pytest.fixture()
def zones(spark):
    return normalize_zone_lookup(boundary_zones(spark))


def test_period_and_daily(fact):
    p = analytics.period_summary(fact).first()
    assert (p.min_date, p.max_date, p.total_trips) == (date(2025, 1, 1), date(2025, 1, 31), 6)
    daily = [(r.date.day, r.trips) for r in analytics.daily_trips(fact).collect()]
    assert daily == [(1, 1), (15, 3), (20, 1), (31, 1)]


def test_top_zones(fact, zones):
    top = [tuple(r) for r in analytics.top_zones_by_revenue(fact, zones).collect()]
    assert top == [
        (20, "Beta", "South", 60.0),
        (999, "Zona desconocida", "N/A", 32.0),
        (10, "Alpha", "North", 20.0),
        (30, "Zona desconocida", "N/A", 14.0),
    ]
    labels = [r.zone_label for r in analytics.with_zone_label(analytics.top_zones_by_revenue(fact, zones)).collect()]
    assert labels[0] == "Beta (20)" and labels[1] == "Zona desconocida (999)"


def test_kpis(fact):
    assert analytics.avg_trip_minutes(fact).first().avg_minutes == pytest.approx(110.0)
    assert analytics.incidence_rate(fact).first().incidence_rate == pytest.approx(100 / 3)
    hours = {r.hour_of_day: r.avg_cost_per_mile for r in analytics.cost_per_mile_by_hour(fact).collect()}
    assert hours[0] == pytest.approx(8.0) and hours[8] == pytest.approx(14 / 3)
    assert hours[12] == pytest.approx(7.0) and hours[23] == pytest.approx(6.0)
    text = analytics.formatted_kpis(fact).first()
    assert (text.trips_text, text.minutes_text, text.rate_text) == ("6", "110.00 min", "33.33%")


def test_empty_selection_gives_nulls(fact):
    k = analytics.kpi_summary(fact, ["1999-01"]).first()
    assert k.total_trips == 0 and k.min_date is None and k.avg_minutes is None
    assert k.incidence_rate is None


def test_bad_selection_raises_before_any_job(fact):
    for bad in ([], ["2025-1"], ["25-01-01"]):
        with pytest.raises(ValueError):
            analytics.daily_trips(fact, bad)


def test_repeated_zone_ids_multiply(spark, fact):
    zones = normalize_zone_lookup(
        spark.createDataFrame(
            [(10, "North", "Alpha", "x"), (10, "North", "Alpha", "x"), (20, "South", "Beta", "y"),
             (20, "South", "Beta Two", "y")],
            "LocationID bigint, Borough string, Zone string, service_zone string",
        )
    )
    rev = {(r.location_id, r.zone_name): r.total_revenue for r in analytics.zone_revenue(fact, zones).collect()}
    assert rev[(10, "Alpha")] == 40.0
    assert rev[(20, "Beta")] == 60.0 and rev[(20, "Beta Two")] == 60.0
    assert enrich_pickup_zone(fact, zones).count() == 2 * 2 + 1 * 2 + 3


def test_subset_selection_against_brute_force(spark, data_root):
    fact = TripFolder(spark, f"{data_root}/sf0.001").fact()
    chosen = ["2023-03", "2024-07", "2025-12", "2030-01"]
    rows = fact.collect()
    picked = [r for r in rows if r.pickup_month in chosen]
    by_day = {}
    for r in picked:
        d = r.tpep_pickup_datetime.date()
        by_day[d] = by_day.get(d, 0) + 1
    got = {r.date: r.trips for r in analytics.daily_trips(fact, chosen).collect()}
    assert got == by_day
    minutes = [(r.tpep_dropoff_datetime - r.tpep_pickup_datetime).total_seconds() / 60 for r in picked]
    assert analytics.avg_trip_minutes(fact, chosen).first().avg_minutes == pytest.approx(
        sum(minutes) / len(minutes)
    )
    monthly = {r.month: r.total_trips for r in analytics.monthly_kpis(fact, chosen).collect()}
    assert sum(monthly.values()) == len(picked) and set(monthly) <= set(chosen)


def test_top_zones_by_month_matches_single_month(spark, data_root):
    f = TripFolder(spark, f"{data_root}/odd")
    fact, zones = f.fact(), f.zones()
    per_month = analytics.top_zones_by_month(fact, zones)
    for month in ("2023-05", "2025-01"):
        alone = [tuple(r) for r in analytics.top_zones_by_revenue(fact, zones, [month]).collect()]
        mine = [
            (r.location_id, r.zone_name, r.borough, r.total_revenue)
            for r in per_month.where(F.col("month") == month).orderBy("rank").collect()
        ]
        assert [(a[0], a[1], a[2]) for a in alone] == [(m[0], m[1], m[2]) for m in mine]
        assert [a[3] for a in alone] == pytest.approx([m[3] for m in mine])


def test_fallback_ranks_like_labelled_when_ids_unique(spark, data_root):
    f = TripFolder(spark, f"{data_root}/sf0.001")
    fact = f.fact()
    unique_zones = f.zones().dropDuplicates(["location_id"])
    a = [r.location_id for r in analytics.top_zones_by_revenue(fact, unique_zones).collect()]
    b = [r.location_id for r in analytics.top_zones_fallback(fact).collect()]
    assert a == b


def test_zone_join_is_broadcast(spark, data_root):
    f = TripFolder(spark, f"{data_root}/sf0.001")
    plan = enrich_pickup_zone(f.fact(), f.zones())._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_job_rejects_bad_selection_before_any_spark_job(spark, data_root):
    from fareway.plans import dashboard_jobs

    group = "fareway-bad-selection"
    spark.sparkContext.setJobGroup(group, "bad month selection")
    try:
        for job in (dashboard_jobs.daily_trips, dashboard_jobs.kpi_summary, dashboard_jobs.top_zones_by_revenue):
            for bad in ([], ["2025/01"]):
                with pytest.raises(ValueError):
                    job(spark, f"{data_root}/sf0.001", bad)
        assert list(spark.sparkContext.statusTracker().getJobIdsForGroup(group)) == []
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_selected_months_reach_the_scan(spark, data_root):
    from fareway.plans import dashboard_jobs

    spark.conf.set("spark.sql.maxMetadataStringLength", 5000)
    january = dashboard_jobs.daily_trips(spark, f"{data_root}/sf0.001", (m for m in ["2025-01"]))
    plan = january._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = plan[plan.index("PushedFilters") :]
    assert "GreaterThanOrEqual(tpep_pickup_datetime,2025-01-01" in pushed
    assert {str(r.date)[:7] for r in january.collect()} == {"2025-01"}


def test_month_with_trailing_newline_is_malformed():
    with pytest.raises(ValueError):
        validate_months(["2025-01\n"])
