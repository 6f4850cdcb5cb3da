"""Warehouse loads and maintenance, each checked by reading the tables back."""

from __future__ import annotations

import os
import uuid
from collections import Counter
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fareway.operators.cleaning import clean_trips
from fareway.operators.model import fact_rows
from fareway.plans.warehouse import (
    Warehouse,
    export_fact_csv,
    month_range_predicates,
    read_fact_csv,
)
from fareway.sources.folder import TripFolder
from tests.trip_rows import boundary_trips


PICKUP_TIME = "hour(tpep_pickup_datetime), minute(tpep_pickup_datetime), second(tpep_pickup_datetime)"


def bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture()
def wh(spark, scratch):
    name = f"wh_{uuid.uuid4().hex[:10]}"
    return Warehouse(spark, name, f"{scratch}/{name}.db")


@pytest.fixture()
def odd(spark, data_root):
    return TripFolder(spark, f"{data_root}/odd")


def test_replace_then_append_doubles_a_month(wh, odd):
    clean = clean_trips(odd.trips())
    wh.load_star(clean, mode="replace")
    first = bag(wh.fact())
    assert first == bag(fact_rows(clean))
    assert wh.table(Warehouse.PAYMENT).count() == 6 and wh.table(Warehouse.RATECODE).count() == 6
    month = "2025-01"
    wh.load_star(clean.where(F.col("source_month") == month), mode="append", create_dimensions=False)
    after = bag(wh.fact())
    for row, n in after.items():
        assert n == first[row] * (2 if row[-1] == month else 1)


def test_mixed_tasks_write_few_files_per_month(wh, odd):
    fact = fact_rows(clean_trips(odd.trips())).repartition(8).persist()
    wh.load_fact(fact, "replace")
    assert bag(wh.fact()) == bag(fact)
    assert len(wh.fact().inputFiles()) <= 2 * len(wh.fact_months())


def test_failed_replacement_keeps_the_earlier_rows(wh, odd):
    fact = fact_rows(clean_trips(odd.trips()))
    wh.load_fact(fact, "replace")
    broken = fact.withColumn("total_amount", F.raise_error(F.lit("unreadable")).cast("double"))
    with pytest.raises(Exception, match="unreadable"):
        wh.load_fact(broken, "replace")
    assert bag(wh.fact()) == bag(fact)


def test_replacement_drops_months_it_lacks(wh, odd):
    fact = fact_rows(clean_trips(odd.trips()))
    wh.load_fact(fact, "replace")
    january = fact.where(F.col("pickup_month") == "2025-01")
    wh.load_fact(january, "replace")
    assert wh.fact_months() == ["2025-01"] and bag(wh.fact()) == bag(january)


def test_unknown_mode_rejected_before_any_write(wh, odd):
    with pytest.raises(ValueError):
        wh.load_star(clean_trips(odd.trips()), mode="upsert")
    assert not wh.exists(Warehouse.FACT) and not wh.exists(Warehouse.PAYMENT)


def test_append_creates_missing_table(wh, spark):
    wh.load_fact(fact_rows(clean_trips(boundary_trips(spark))), "append")
    assert wh.fact().count() == 6


def test_reload_month_replaces_only_that_month(wh, odd):
    fact = fact_rows(clean_trips(odd.trips()))
    wh.load_fact(fact, "replace")
    wh.load_fact(fact.where(F.col("pickup_month") == "2025-01"), "append")
    wh.reload_month(fact, "2025-01")
    assert bag(wh.fact()) == bag(fact)
    wh.reload_month(fact.limit(0), "2025-02")
    assert wh.fact().where(F.col("pickup_month") == "2025-02").count() == 0
    assert bag(wh.fact().where(F.col("pickup_month") != "2025-02")) == bag(
        fact.where(F.col("pickup_month") != "2025-02")
    )


def test_delete_year_keeps_other_years(wh, odd):
    fact = fact_rows(clean_trips(odd.trips()))
    wh.load_fact(fact, "replace")
    removed = wh.delete_year(2024)
    assert removed and all(m.startswith("2024-") for m in removed)
    assert bag(wh.fact()) == bag(fact.where(~F.col("pickup_month").startswith("2024-")))
    assert wh.delete_year(1999) == []


def test_cluster_keeps_rows_and_months(wh, odd):
    fact = fact_rows(clean_trips(odd.trips()))
    wh.load_fact(fact, "replace")
    months = wh.fact_months()
    wh.cluster_fact(num_partitions=6)
    assert bag(wh.fact()) == bag(fact)
    assert wh.fact_months() == months


def test_clustered_blocks_are_skipped_by_a_filter_on_any_key(wh, spark, data_root):
    month = "2024-05"
    one_month = F.expr(f"make_timestamp_ntz(2024, 5, 1 + id % 31, {PICKUP_TIME})")
    fact = TripFolder(spark, f"{data_root}/sf0.01").fact().withColumn("id", F.monotonically_increasing_id())
    fact = fact.withColumn("tpep_pickup_datetime", one_month).withColumn("pickup_month", F.lit(month))
    wh.load_fact(fact)
    wh.cluster_fact(num_partitions=200)
    blocks = []
    for path in wh.fact().inputFiles():
        footer = pq.ParquetFile(path.removeprefix("file:")).metadata
        for i in range(footer.num_row_groups):
            columns = [footer.row_group(i).column(c) for c in range(footer.num_columns)]
            blocks.append({c.path_in_schema: c.statistics for c in columns})
    assert len(blocks) == 200

    def touched(column, low, high=None):
        high = low if high is None else high
        return sum(b[column].min <= high and b[column].max >= low for b in blocks)

    assert touched("tpep_pickup_datetime", datetime(2024, 5, 9), datetime(2024, 5, 9, 23, 59, 59)) < 200 / 3
    assert touched("pulocationid", 132) < 200 / 3 and touched("pulocationid", 48) < 200 / 3
    assert touched("payment_type_id", 2) < 200 / 3 and touched("payment_type_id", 4) < 200 / 3
    assert touched("ratecode_id", 2.0) < 200 / 3 and touched("ratecode_id", 99.0) < 200 / 3


def test_cluster_selected_months_only(wh, odd):
    fact = fact_rows(clean_trips(odd.trips()))
    wh.load_fact(fact, "replace")
    wh.cluster_fact(months=["2025-01", "2025-02"])
    assert bag(wh.fact()) == bag(fact)


def test_stage_rewrite_replaces_month_even_when_empty(wh, spark):
    raw = boundary_trips(spark)
    counts = {r.source_month: (r.rows_in, r.rows_out) for r in wh.stage_clean(raw).collect()}
    assert counts == {"2025-01": (17, 6)}
    assert wh.stage().count() == 6
    # A rerun in which no row of the month survives leaves the month empty.
    wh.stage_clean(raw.withColumn("fare_amount", F.lit(0.0)))
    assert wh.stage().count() == 0


def test_rejects_written_apart(wh, spark):
    wh.stage_clean(boundary_trips(spark), with_rejects=True)
    assert wh.rejects().count() == 11 and wh.stage().count() == 6
    assert wh.rejects().columns[-2:] == ["source_month", "reject_rule"]


def test_zone_table_replaced_whole(wh, odd):
    wh.load_zones(odd.zones())
    wh.load_zones(odd.zones().limit(3))
    assert wh.zones().count() == 3
    wh.reset()
    assert wh.zones() is None and not wh.exists(Warehouse.FACT)


def test_csv_round_trip(spark, scratch, odd):
    fact = fact_rows(clean_trips(odd.trips()))
    out = f"{scratch}/csv"
    export_fact_csv(fact, out)
    lines = []
    for name in sorted(os.listdir(out)):
        if name.endswith(".csv"):
            with open(os.path.join(out, name)) as fh:
                lines.extend(fh.read().splitlines())
    assert len(lines) == fact.count()
    assert all(len(line.split(",")) == 15 for line in lines)
    assert not lines[0].startswith("vendorid")
    assert bag(read_fact_csv(spark, out)) == bag(fact.drop("pickup_month"))


def test_months_between():
    from fareway.plans.warehouse import months_between

    assert months_between(datetime(2024, 11, 30), datetime(2025, 2, 1)) == [
        "2024-11", "2024-12", "2025-01", "2025-02"
    ]


def test_jdbc_month_predicates():
    preds = month_range_predicates(["2024-12", "2025-13"])
    assert preds == [
        "tpep_pickup_datetime >= TIMESTAMP '2024-12-01 00:00:00' "
        "AND tpep_pickup_datetime < TIMESTAMP '2025-01-01 00:00:00'"
    ]


def test_dashboard_falls_back_only_without_zone_table(wh, odd):
    from fareway.plans.dashboard import top_zones

    wh.load_fact(fact_rows(clean_trips(odd.trips())), "replace")
    fallback = top_zones(wh, ["2025-01"]).collect()
    assert fallback and all(r.zone_name == "Zona desconocida" and r.borough == "N/A" for r in fallback)
    wh.load_zones(odd.zones())
    labelled = top_zones(wh, ["2025-01"]).collect()
    assert any(r.zone_name != "Zona desconocida" for r in labelled)
    assert all(r.zone_label.endswith(f"({r.location_id})") for r in labelled)


def _plan(df) -> str:
    jvm = df.sparkSession._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def test_month_selection_prunes_partitions(wh, odd):
    from fareway.operators import analytics

    wh.load_fact(fact_rows(clean_trips(odd.trips())), "replace")
    df = analytics.daily_trips(wh.fact(), ["2025-01", "2025-03"])
    plan = _plan(df)
    assert "PartitionFilters: [pickup_month" in plan
    assert "IN (2025-01,2025-03)" in plan


def test_no_python_functions_in_plans(wh, odd):
    from fareway.operators import analytics

    wh.load_fact(fact_rows(clean_trips(odd.trips())), "replace")
    for df in (
        analytics.kpi_summary(wh.fact()),
        analytics.top_zones_by_month(wh.fact(), odd.zones()),
        clean_trips(odd.trips()),
    ):
        plan = _plan(df)
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_restaging_some_months_keeps_the_others(wh, odd):
    raw = odd.trips()
    wh.stage_clean(raw)
    before = bag(wh.stage())
    wh.stage_clean(raw.where(F.col("source_month") == "2025-01"))
    assert bag(wh.stage()) == before


def test_replace_discards_months_not_reloaded(wh, odd):
    fact = fact_rows(clean_trips(odd.trips()))
    wh.load_fact(fact, "replace")
    only = fact.where(F.col("pickup_month") == "2024-05")
    wh.load_fact(only, "replace")
    assert bag(wh.fact()) == bag(only)
    assert wh.fact_months() == ["2024-05"]


def test_new_source_columns_reach_stage_and_rejects(spark):
    wh = Warehouse.scratch(spark, "columns_test")
    raw = boundary_trips(spark)
    wh.stage_clean(raw, with_rejects=True)
    later = boundary_trips(spark, "yellow_tripdata_2025-02.parquet").withColumn("night_fee", F.lit(1.5))
    wh.stage_clean(later, with_rejects=True)
    fees = wh.stage().groupBy("source_month").agg(F.sum("night_fee"), F.count("*")).collect()
    assert {tuple(r) for r in fees} == {("2025-01", None, 6), ("2025-02", 1.5, 1)}
    assert wh.rejects().where("night_fee = 1.5").count() == 16
    wh.stage_month(clean_trips(raw.withColumn("toll_tag", F.lit("t"))), "2025-01")
    assert wh.stage().where("toll_tag = 't' AND night_fee IS NULL").count() == 6
