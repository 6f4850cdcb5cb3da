"""Property tests: cleaning against a plain-Python statement of the rules,
and the one-run dashboard report against the single-question functions."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime, timedelta

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fareway.operators import analytics
from fareway.operators.cleaning import clean_trips
from fareway.plans.dashboard import dashboard_report
from fareway.schema import RAW_TRIP_SCHEMA
from fareway.sources.folder import TripFolder
from fareway.sources.zones import normalize_zone_lookup
from tests.trip_rows import boundary_trips, boundary_zones

BASE = datetime(2025, 1, 1)
MONEY = st.one_of(st.none(), st.just(math.nan), st.sampled_from([-1.0, 0.0, 0.5, 7.25, 60.0]))
PICKUPS = st.one_of(
    st.none(),
    st.integers(min_value=-3 * 86400, max_value=34 * 86400).map(lambda s: BASE + timedelta(seconds=s)),
)
DURATIONS = st.one_of(
    st.none(),
    st.sampled_from([-60.0, 0.0, 59.9, 60.0, 60.1, 600.0, 36000.0, 36000.5, 36001.0]),
)
ROWS = st.tuples(PICKUPS, DURATIONS, MONEY, MONEY, MONEY, MONEY)


def keeps(pickup, seconds, passengers, distance, fare, total) -> bool:
    """The cleaning rules for month 2025-01, stated directly."""

    def ok(v):
        return v is not None and not math.isnan(v)

    if not ok(passengers) or pickup is None:
        return False
    if not (ok(distance) and distance > 0 and ok(fare) and fare > 0 and ok(total) and total > 0):
        return False
    if seconds is None or not (60 <= seconds <= 36000):
        return False
    return pickup.year == 2025 and pickup.month == 1


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(ROWS, min_size=1, max_size=40))
def test_cleaning_matches_the_rules(spark, rows):
    data = []
    expected = Counter()
    for i, (pickup, seconds, passengers, distance, fare, total) in enumerate(rows):
        dropoff = None if pickup is None or seconds is None else pickup + timedelta(seconds=seconds)
        data.append(
            (i, pickup, dropoff, passengers, distance, 1.0, "N", 1, 2, 1, fare, 0.0, 0.5, 1.0,
             0.0, 1.0, total, None, math.nan, None, "x/yellow_tripdata_2025-01.parquet")
        )
        if keeps(pickup, None if dropoff is None else (dropoff - pickup).total_seconds(),
                 passengers, distance, fare, total):
            expected[i] += 1
    df = spark.createDataFrame(data, RAW_TRIP_SCHEMA)
    kept = clean_trips(df).collect()
    assert Counter(r.vendorid for r in kept) == expected
    assert all(r.airport_fee == 0.0 and r.congestion_surcharge == 0.0 for r in kept)


def test_report_sections_agree_with_single_questions(spark):
    from fareway.operators.model import fact_rows

    fact = fact_rows(clean_trips(boundary_trips(spark)))
    zones = normalize_zone_lookup(boundary_zones(spark))
    report = dashboard_report(fact, zones).collect()
    by_section = {}
    for r in report:
        by_section.setdefault(r.section, []).append(r)
    period = {r.item: r for r in by_section["period"]}
    assert period["min_date"].label == "2025-01-01" and period["total_trips"].value == 6.0
    daily = {r.item: r.value for r in by_section["daily_trips"]}
    assert daily == {str(r.date): float(r.trips) for r in analytics.daily_trips(fact).collect()}
    top = [(int(r.item), r.value) for r in sorted(by_section["top_zones"], key=lambda r: r.rank)]
    assert top == [(r.location_id, r.total_revenue) for r in analytics.top_zones_by_revenue(fact, zones).collect()]
    assert by_section["avg_trip_minutes"][0].value == pytest.approx(110.0)
    assert by_section["incidence_rate"][0].value == pytest.approx(100 / 3)
    hours = {int(r.item): r.value for r in by_section["cost_per_mile_by_hour"]}
    expected = {r.hour_of_day: r.avg_cost_per_mile for r in analytics.cost_per_mile_by_hour(fact).collect()}
    assert hours.keys() == expected.keys()
    assert all(hours[h] == pytest.approx(expected[h]) for h in hours)
    assert [r.section for r in report][0] == "period"


def test_report_without_zone_table_uses_placeholders(spark):
    from fareway.operators.model import fact_rows

    fact = fact_rows(clean_trips(boundary_trips(spark)))
    top = [r for r in dashboard_report(fact, None).collect() if r.section == "top_zones"]
    assert {r.borough for r in top} == {"N/A"} and top[0].label == "Zona desconocida (20)"


def test_preview_rows_occur_in_input(spark, data_root):
    from fareway.plans.profiling_jobs import preview_trips

    folder = f"{data_root}/odd"
    shown = preview_trips(spark, folder).collect()
    assert len(shown) == 5
    stored = TripFolder(spark, folder).stored("yellow_trips")
    for row, n in Counter(tuple(r) for r in shown).items():
        cond = None
        for name, value in zip(stored.columns, row):
            if value is None:
                c = F.col(name).isNull()
            elif isinstance(value, float) and math.isnan(value):
                c = F.isnan(name)
            else:
                c = F.col(name) == F.lit(value)
            cond = c if cond is None else cond & c
        assert stored.where(cond).count() >= n


def test_sections_match_single_questions(spark, data_root):
    from fareway.plans.dashboard import dashboard_sections

    f = TripFolder(spark, f"{data_root}/odd")
    fact, zones = f.fact(), f.zones()
    months = ["2023-07", "2025-02"]
    parts = dashboard_sections(fact, zones, months)
    single = {
        "period": analytics.period_summary(fact, months),
        "daily_trips": analytics.daily_trips(fact, months),
        "top_zones": analytics.with_zone_label(analytics.top_zones_by_revenue(fact, zones, months)),
        "avg_trip_minutes": analytics.avg_trip_minutes(fact, months),
        "incidence_rate": analytics.incidence_rate(fact, months),
        "cost_per_mile_by_hour": analytics.cost_per_mile_by_hour(fact, months),
    }
    for name, expected in single.items():
        got = parts[name]
        assert got.columns == expected.columns, name
        a, b = got.collect(), expected.collect()
        assert len(a) == len(b), name
        for x, y in zip(a, b):
            for u, v in zip(x, y):
                if isinstance(v, float):
                    assert u == pytest.approx(v), name
                else:
                    assert u == v, name
