"""The trip warehouse: the star schema as managed tables of one database.

Tables:

* ``fact_trips``       - one row per cleaned trip, partitioned by ``pickup_month``.
* ``dim_payment_type`` and ``dim_ratecode`` - six literal rows each.
* ``dim_taxi_zone``    - the normalised zone lookup.
* ``clean_stage``      - cleaned trips with every source column, partitioned
  by ``source_month`` (the month of the delivering file).
* ``clean_rejects``    - rows cleaning dropped, with the first rule they fail.

* ``fleet_stage``      - cleaned trips of all taxi fleets with every column that
  any file brought, partitioned by ``fleet`` and ``source_month``.

Month-level maintenance touches only the months involved: a load replaces the
partitions it has rows of, and deleting a year drops its months' partitions.
Every table is created before it is filled and every replacement can run again,
so a run that is stopped at any point can simply be repeated.  Tasks write their
own files and the job commits them at the end, so a lost executor only reruns
its tasks.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fareway.functions.months import check_month, month_ranges, validate_months
from fareway.operators.cleaning import DEFAULT_RULES, CleaningRules, clean_trips, tag_rejects
from fareway.operators.clustering import interleaved
from fareway.operators.fleets import clean_fleet_trips, union_fleets
from fareway.operators.model import fact_rows, payment_type_dim, ratecode_dim
from fareway.schema import (
    FACT_COLUMNS,
    FACT_EXPORT_COLUMNS,
    FACT_EXPORT_SCHEMA,
    FACT_SCHEMA,
    FLEET_SCHEMA,
    PAYMENT_DIM_SCHEMA,
    PICKUP,
    RATECODE_DIM_SCHEMA,
    REJECTS_SCHEMA,
    STAGE_SCHEMA,
    ZONE_DIM_SCHEMA,
    ddl,
)
from fareway.session import new_work_dir
from fareway.sources.trips import conform_trips, with_source_month

LOAD_MODES = ("replace", "append")

_NAME = re.compile(r"[A-Za-z_][A-Za-z0-9_]*")


def check_load_mode(mode: str) -> str:
    """'replace' or 'append'; anything else is an error raised before any write."""
    if mode not in LOAD_MODES:
        raise ValueError(f"load mode must be 'replace' or 'append', not {mode!r}")
    return mode


def _new_columns(df: DataFrame) -> list[str]:
    """Source columns beyond the standard trip layout."""
    known = {*STAGE_SCHEMA.fieldNames(), "reject_rule"}
    return [c for c in df.columns if c not in known]


class Warehouse:
    """Star-schema tables in one database of the session catalog."""

    FACT = "fact_trips"
    PAYMENT = "dim_payment_type"
    RATECODE = "dim_ratecode"
    ZONES = "dim_taxi_zone"
    STAGE = "clean_stage"
    REJECTS = "clean_rejects"
    FLEETS = "fleet_stage"

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        if not _NAME.fullmatch(database):
            raise ValueError(f"database name must be a plain identifier, not {database!r}")
        self.spark = spark
        self.database = database
        where = f" LOCATION '{location}'" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")

    @classmethod
    def scratch(cls, spark: SparkSession, label: str = "warehouse") -> "Warehouse":
        """A new, empty warehouse in its own folder under the shared work folder."""
        name = f"fareway_{label}_{uuid.uuid4().hex[:12]}"
        return cls(spark, name, new_work_dir(spark, label) + f"/{name}.db")

    # -- names and reads -------------------------------------------------

    def table_name(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.table_name(name))

    def fact(self) -> DataFrame:
        """``fact_trips`` in its standard column order."""
        return self.table(self.FACT).select(*FACT_COLUMNS)

    def zones(self) -> DataFrame | None:
        """``dim_taxi_zone``, or None when no zone table has been loaded."""
        return self.table(self.ZONES) if self.exists(self.ZONES) else None

    def fact_months(self) -> list[str]:
        """Months with a ``fact_trips`` partition (catalog metadata, no data read)."""
        return sorted(month for (month,) in self.partitions(self.FACT))

    # -- staging ---------------------------------------------------------

    def create(self, name: str, schema: StructType, *keys: str) -> None:
        """Create a Parquet table, partitioned by ``keys``, unless it exists.

        Files that a stopped run left in the table's folder belong to no table:
        they stay, unread, and the table gets a new folder beside them.
        """
        if self.exists(name):
            return
        # The option makes an overwrite replace only the partitions it writes.
        command = f"CREATE TABLE {self.table_name(name)} ({ddl(schema)}) USING parquet"
        if keys:
            command += f" OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY ({', '.join(keys)})"
        try:
            self.spark.sql(command)
        except PySparkException as error:
            if error.getCondition() != "LOCATION_ALREADY_EXISTS":
                raise
            self.spark.sql(f"{command} LOCATION '{self.folder()}/{name}-{uuid.uuid4().hex[:12]}'")

    def folder(self) -> str:
        """The folder of the database."""
        return self.spark.catalog.getDatabase(self.database).locationUri.rstrip("/")

    def location(self, name: str) -> str:
        """The folder of a table."""
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.table_name(name)}").where("col_name = 'Location'")
        return rows.first()["data_type"]

    def partitions(self, name: str) -> set[tuple[str, ...]]:
        """The keys of a table's partitions (catalog metadata, no data read)."""
        if not self.exists(name):
            return set()
        rows = self.spark.sql(f"SHOW PARTITIONS {self.table_name(name)}").collect()
        return {tuple(part.split("=", 1)[1] for part in r[0].split("/")) for r in rows}

    def replace_partitions(self, name: str, rows: DataFrame, *keys: str) -> set[tuple[str, ...]]:
        """Replace the partitions that ``rows`` has rows of, and return their keys.

        The earlier files of a partition stay until the new ones are complete.  One
        shuffle by the keys lets adaptive execution split a hot partition over
        several tasks and merge small ones, so files come near the advisory size.
        """
        written = Observation()
        found = rows.observe(written, F.collect_set(F.struct(*keys)).alias("keys"))
        self._matched(name, found.hint("rebalance", *keys)).write.mode("overwrite").insertInto(self.table_name(name))
        try:
            return {tuple(key) for key in written.get["keys"]}
        except Py4JJavaError:  # Spark plans no observation where it knows that there are no rows
            if rows.isEmpty():
                return set()
            raise

    def drop_partitions(self, name: str, keys: Iterable[tuple[str, ...]], *columns: str) -> None:
        specs = [
            "PARTITION (" + ", ".join(f"{c} = '{v}'" for c, v in zip(columns, key, strict=True)) + ")"
            for key in sorted(keys)
        ]
        if specs:
            self.spark.sql(f"ALTER TABLE {self.table_name(name)} DROP IF EXISTS {', '.join(specs)}")

    def stage_month(self, clean: DataFrame, month: str) -> None:
        """Write one cleaned month to ``clean_stage``, replacing only that month."""
        month = check_month(month)
        self.create(self.STAGE, STAGE_SCHEMA, "source_month")
        clean = clean.where(F.col("source_month") == month)
        rows = conform_trips(clean, keep=(*_new_columns(clean), "source_month"))
        if not self.replace_partitions(self.STAGE, rows, "source_month"):
            self.drop_partitions(self.STAGE, [(month,)], "source_month")

    def stage(self, months: Iterable[str] | None = None) -> DataFrame:
        """Cleaned trips of the staged months (all by default)."""
        df = self.table(self.STAGE)
        chosen = validate_months(months)
        if chosen is not None:
            df = df.where(F.col("source_month").isin(chosen))
        return df.select(*[f.name for f in STAGE_SCHEMA.fields], *_new_columns(df))

    def _matched(self, name: str, rows: DataFrame) -> DataFrame:
        """``rows`` in the columns of a table, which gains those it lacks."""
        held = self.table(name).columns
        new = StructType([f for f in rows.schema.fields if f.name not in held])
        if new.fields:
            self.spark.sql(f"ALTER TABLE {self.table_name(name)} ADD COLUMNS ({ddl(new)})")
        present = set(rows.columns)
        columns = []
        for field in self.table(name).schema.fields:
            value = F.col(f"`{field.name}`") if field.name in present else F.lit(None)
            columns.append(value.cast(field.dataType).alias(field.name))
        return rows.select(*columns)

    def _replace_months(self, name: str, schema: StructType, rows: DataFrame, months: set[str]) -> DataFrame:
        """Make ``rows`` all that a table holds of ``months``; return its rows of each."""
        self.create(name, schema, "source_month")
        written = self.replace_partitions(name, rows, "source_month")
        self.drop_partitions(name, self.partitions(name) & {(m,) for m in months} - written, "source_month")
        held = self.table(name).where(F.col("source_month").isin(sorted(months)))
        return held.groupBy("source_month").agg(F.count("*").alias("n"))

    def stage_clean(
        self,
        raw: DataFrame,
        rules: CleaningRules = DEFAULT_RULES,
        with_rejects: bool = False,
        with_stage: bool = True,
    ) -> DataFrame:
        """Clean every source month of ``raw`` and stage it, one partition per month.

        A month present in ``raw`` replaces its earlier stage, also when none of
        its rows survive; other months are untouched.  With ``with_rejects`` the
        dropped rows go to ``clean_rejects`` the same way (``with_stage=False``
        writes only those).  Columns that no earlier file had are added to both
        tables.  Returns the per-month counts (``source_month, rows_in,
        rows_out``): the first from the file names alone, the second from the
        written tables, so no rule runs twice.
        """
        if "source_month" not in raw.columns:
            raw = with_source_month(raw)
        read = {r[0]: r[1] for r in raw.groupBy("source_month").count().collect()}
        months, new = set(read), _new_columns(raw)
        kept, dropped = None, None
        if with_rejects:
            rows = conform_trips(tag_rejects(raw, rules=rules), keep=(*new, "reject_rule", "source_month"))
            dropped = dict(self._replace_months(self.REJECTS, REJECTS_SCHEMA, rows, months).collect())
        if with_stage:
            rows = conform_trips(clean_trips(raw, rules=rules), keep=(*new, "source_month"))
            kept = dict(self._replace_months(self.STAGE, STAGE_SCHEMA, rows, months).collect())
        return self.spark.createDataFrame(
            [(m, n, kept.get(m, 0) if with_stage else n - (dropped or {}).get(m, 0)) for m, n in sorted(read.items())],
            "source_month string, rows_in bigint, rows_out bigint",
        )

    def stage_fleets(self, fleets: Iterable[DataFrame]) -> DataFrame:
        """Stage cleaned trips of several fleets and layouts, keeping every column.

        Each frame holds ``fleet_trips`` rows of one layout.  A fleet's month replaces
        its earlier stage, also when none of its rows survive; other months and
        fleets are untouched.  A column that no earlier file had is added to the
        table and is null elsewhere.  Returns the whole stage.
        """
        keys = ("fleet", "source_month")
        raw = list(fleets)
        self.create(self.FLEETS, FLEET_SCHEMA, *keys)
        earlier = self.partitions(self.FLEETS)
        written = self.replace_partitions(self.FLEETS, union_fleets([clean_fleet_trips(f) for f in raw]), *keys)
        if earlier - written:  # a month may have lost all its rows
            delivered = union_fleets([f.select(*keys) for f in raw]).distinct().collect()
            self.drop_partitions(self.FLEETS, earlier & {tuple(r) for r in delivered} - written, *keys)
        return self.fleets()

    def fleets(self) -> DataFrame:
        """``fleet_stage`` in its standard column order, then the columns that later files added."""
        standard = FLEET_SCHEMA.fieldNames()
        table = self.table(self.FLEETS)
        return table.select(*standard, *(c for c in table.columns if c not in standard))

    def rejects(self) -> DataFrame:
        """Rows cleaning dropped, values unchanged, with ``source_month`` and
        ``reject_rule``."""
        df = self.table(self.REJECTS)
        return df.select(*[f.name for f in STAGE_SCHEMA.fields], "reject_rule", *_new_columns(df))

    # -- dimensions -------------------------------------------------------

    def _replace_table(self, name: str, schema: StructType, rows: DataFrame) -> None:
        self.create(name, schema)
        rows.select(*schema.fieldNames()).write.mode("overwrite").insertInto(self.table_name(name))

    def write_static_dimensions(self) -> None:
        """Replace ``dim_payment_type`` and ``dim_ratecode`` with their literal rows."""
        self._replace_table(self.PAYMENT, PAYMENT_DIM_SCHEMA, payment_type_dim(self.spark))
        self._replace_table(self.RATECODE, RATECODE_DIM_SCHEMA, ratecode_dim(self.spark))

    def load_zones(self, zones: DataFrame) -> None:
        """Replace ``dim_taxi_zone`` whole with a normalised zone lookup."""
        self._replace_table(self.ZONES, ZONE_DIM_SCHEMA, zones)

    # -- facts ------------------------------------------------------------

    def load_fact(self, fact: DataFrame, mode: str = "replace") -> None:
        """Write fact rows to ``fact_trips``, partitioned by ``pickup_month``.

        'replace' discards every earlier fact row of any month; 'append' adds
        rows without deduplication (loading a month twice doubles it) and
        creates the table when absent.

        A replacement first writes the months it has and then drops the others, so
        a load that fails while writing leaves the earlier rows in place, and one
        that is stopped can be repeated.  An append that is stopped may leave a part
        of its rows; ``reload_month`` repairs a month.
        """
        check_load_mode(mode)
        self.create(self.FACT, FACT_SCHEMA, "pickup_month")
        rows, earlier = fact.select(*FACT_COLUMNS), self.partitions(self.FACT)
        if mode == "append" and earlier:
            rows.hint("rebalance", "pickup_month").write.insertInto(self.table_name(self.FACT))
            return
        written = self.replace_partitions(self.FACT, rows, "pickup_month")
        self.drop_partitions(self.FACT, earlier - written, "pickup_month")

    def append_batch(self, fact: DataFrame, batch: str) -> str | None:
        """Append fact rows so that running the same batch again changes nothing.

        The earlier rows of the batch's months are first copied to a folder named
        for the batch, which counts only once it is complete.  The months are then
        written anew from that copy and the batch's rows, so a repeat after a stop
        starts from the same rows.  Until the batch is done no other job should
        write these months.  Returns the copy's folder if this call made it, for the
        caller to ``forget`` once the batch will not be repeated.
        """
        self.create(self.FACT, FACT_SCHEMA, "pickup_month")
        fact = fact.select(*FACT_COLUMNS)
        copy, made = f"{self.folder()}/{self.FACT}_before_{batch}", None
        if not self._path(f"{copy}/_SUCCESS")[1]:
            months = [r[0] for r in fact.select("pickup_month").distinct().collect()]
            earlier = self.fact().where(F.col("pickup_month").isin(months))
            mark = ("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            earlier.write.option(*mark).mode("overwrite").parquet(copy)
            made = copy
        before = self.spark.read.schema(FACT_SCHEMA).parquet(copy)
        self.replace_partitions(self.FACT, before.union(fact), "pickup_month")
        return made

    def _path(self, path: str) -> tuple:
        """A path's file system and handle, the latter None if nothing is there."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        system = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return system, path if system.exists(path) else None

    def forget(self, copy: str) -> None:
        """Delete a folder that ``append_batch`` made and returned."""
        system, path = self._path(copy)
        if path:
            system.delete(path, True)

    def load_missing_months(self, raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
        """Load the source months of ``raw`` that ``fact_trips`` has no row of.

        Months already loaded stay untouched.  New months are moved into place
        one partition at a time, so a run that stops leaves each of them whole
        or absent and the next run completes the table.  Returns ``month``,
        ``status`` ('present' or 'loaded') and ``rows`` (held afterwards).
        """
        self.create(self.FACT, FACT_SCHEMA, "pickup_month")
        present = {r[0] for r in self.fact().select("pickup_month").distinct().collect()}
        months = {r[0] for r in raw.select("source_month").distinct().collect()}
        missing = raw.where(F.col("source_month").isin(sorted(months - present)))
        self.replace_partitions(self.FACT, fact_rows(clean_trips(missing, rules=rules)), "pickup_month")
        status = self.spark.createDataFrame(
            [(m, "present" if m in present else "loaded") for m in sorted(months)], "month string, status string"
        )
        held = self.fact().groupBy(F.col("pickup_month").alias("month")).agg(F.count("*").alias("rows"))
        return (
            status.join(held, "month", "left")
            .select("month", "status", F.coalesce("rows", F.lit(0).cast("bigint")).alias("rows"))
            .orderBy("month")
        )

    def load_star(
        self,
        clean: DataFrame,
        mode: str = "replace",
        create_dimensions: bool = True,
    ) -> None:
        """Load cleaned trips as fact rows, writing the static dimensions first.

        The mode is checked before anything is written.
        """
        check_load_mode(mode)
        if create_dimensions:
            self.write_static_dimensions()
        self.load_fact(fact_rows(clean), mode)

    def reload_month(self, fact: DataFrame, month: str) -> None:
        """Make ``fact``'s rows of ``month`` the only rows of that month.

        Other months are untouched, and a month whose rebuild has no rows ends with
        no rows.
        """
        month = check_month(month)
        self.create(self.FACT, FACT_SCHEMA, "pickup_month")
        rows = fact.select(*FACT_COLUMNS).where(F.col("pickup_month") == month)
        if not self.replace_partitions(self.FACT, rows, "pickup_month"):
            self.drop_partitions(self.FACT, [(month,)], "pickup_month")

    def remove_repeats(self) -> list[str]:
        """Keep one row of each trip, in every month; return the months that had repeats.

        Rows are repeats if they agree in all columns, null equal to null.  Months are
        first searched by hashes of their rows, which shuffle a fraction of the table,
        and only those with repeats are rewritten, each at once: a stop loses no trip
        and the next run completes the work.
        """
        fact = self.fact()
        hashes = [F.xxhash64(*FACT_COLUMNS).alias("one"), F.hash(*FACT_COLUMNS).alias("other")]
        copies = fact.select("pickup_month", *hashes).groupBy("pickup_month", "one", "other").count()
        months = sorted(r[0] for r in copies.where("count > 1").select("pickup_month").distinct().collect())
        if months:
            rows = fact.where(F.col("pickup_month").isin(months)).dropDuplicates(FACT_COLUMNS)
            self.replace_partitions(self.FACT, rows, "pickup_month")
        return months

    def delete_year(self, year: int) -> list[str]:
        """Drop every ``fact_trips`` partition whose pickup year is ``year``.

        Returns the months removed; a year without rows changes nothing.
        """
        prefix = f"{int(year):04d}-"
        months = [m for m in self.fact_months() if m.startswith(prefix)]
        self.drop_partitions(self.FACT, [(m,) for m in months], "pickup_month")
        return months

    def cluster_fact(
        self, num_partitions: int | None = None, months: Iterable[str] | None = None
    ) -> None:
        """Rewrite ``fact_trips`` so filters on pickup time, pickup zone, payment
        type and rate code skip unrelated data; the rows do not change.

        Within each month, rows follow an order that interleaves all four keys (see
        ``operators.clustering``), so the statistics of files and row groups let a
        filter on any one of them skip most of a month.  A hot month is split by
        sampled bounds, never held by one task.  One partition overwrite replaces the
        months; until it commits, the earlier files stay.

        With ``months`` only those partitions are read and rewritten (after a
        monthly load, say), so the shuffle is the size of the new months, not
        of the table.
        """
        if not self.exists(self.FACT):
            raise ValueError("fact_trips does not exist")
        fact = self.fact()
        chosen = validate_months(months)
        if chosen is not None:
            fact = fact.where(F.col("pickup_month").isin(chosen))
        clustered = interleaved(fact, num_partitions).select(*FACT_COLUMNS)
        clustered.write.mode("overwrite").insertInto(self.table_name(self.FACT))

    def drop_table(self, name: str) -> None:
        """Drop a table of this warehouse if present."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.table_name(name)}")

    def reset(self) -> DataFrame:
        """Drop the fact table and the three dimensions; other tables stay.

        Returns ``table_name``, ``rows_dropped`` (null for a table that did not
        exist) and ``exists_after`` for each of the four.
        """
        outcome = []
        for name in (self.FACT, self.PAYMENT, self.RATECODE, self.ZONES):
            rows = self.table(name).count() if self.exists(name) else None
            self.drop_table(name)
            outcome.append((name, rows, self.exists(name)))
        return self.spark.createDataFrame(outcome, "table_name string, rows_dropped bigint, exists_after boolean")


# -- exports ----------------------------------------------------------------

CSV_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def export_fact_csv(fact: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Header-less comma-separated text, one line per fact row, for bulk loads.

    Fifteen fact columns in fact order; times as 'yyyy-MM-dd HH:mm:ss'; null
    as an empty field; numbers in a form that reads back to the same value.
    Every task writes its own file, so the export is as parallel as the table.
    """
    (
        fact.select(*FACT_EXPORT_COLUMNS)
        .write.mode(mode)
        .option("header", False)
        .option("timestampNTZFormat", CSV_TIME_FORMAT)
        .option("nullValue", "")
        .csv(path)
    )


def read_fact_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read files written by ``export_fact_csv`` back with the fact types."""
    return (
        spark.read.schema(FACT_EXPORT_SCHEMA)
        .option("header", False)
        .option("timestampNTZFormat", CSV_TIME_FORMAT)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def export_fact_jdbc(
    fact: DataFrame,
    url: str,
    table: str = "fact_trips",
    mode: str = "replace",
    properties: dict[str, str] | None = None,
    batch_size: int = 250_000,
    max_connections: int | None = None,
) -> None:
    """Bulk-copy fact rows into a relational table over JDBC.

    'replace' empties the target first (keeping its definition and indexes);
    'append' keeps earlier rows.  Each task inserts its partition in batches of
    ``batch_size`` rows and commits on its own, so a failed run may leave part
    of the rows.  ``max_connections`` caps the tasks writing at once.
    """
    check_load_mode(mode)
    rows = fact.select(*FACT_EXPORT_COLUMNS)
    if max_connections:
        rows = rows.coalesce(max_connections)
    writer = rows.write.option("batchsize", batch_size)
    if mode == "replace":
        writer = writer.mode("overwrite").option("truncate", True)
    else:
        writer = writer.mode("append")
    writer.jdbc(url, table, properties=properties or {})


def month_range_predicates(months: Iterable[str], column: str = PICKUP) -> list[str]:
    """One SQL range predicate per selected calendar month, for partitioned JDBC reads.

    Ranges on the pickup time let the database use an index on it; a
    month-key function of the column would hide it.
    """
    preds = []
    for month in validate_months(months) or []:
        for start, end in month_ranges([month]):
            preds.append(
                f"{column} >= TIMESTAMP '{start}-01 00:00:00' "
                f"AND {column} < TIMESTAMP '{end}-01 00:00:00'"
            )
    return preds


def read_fact_jdbc(
    spark: SparkSession,
    url: str,
    months: Iterable[str] | None = None,
    table: str = "fact_trips",
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read fact rows of the selected months from a relational table, one
    partition (and one database range query) per month.

    Without a selection, every month between the table's first and last pickup
    is read; the bounds come from one small aggregate query.
    """
    props = properties or {}
    if months is None:
        bounds = spark.read.jdbc(
            url,
            f"(SELECT MIN({PICKUP}) AS lo, MAX({PICKUP}) AS hi FROM {table}) bounds",
            properties=props,
        ).first()
        if bounds is None or bounds["lo"] is None:
            return spark.createDataFrame([], FACT_EXPORT_SCHEMA)
        months = months_between(bounds["lo"], bounds["hi"])
    preds = month_range_predicates(months)
    if not preds:
        raise ValueError("select at least one calendar month")
    df = spark.read.jdbc(url, table, predicates=preds, properties=props)
    return df.select(
        *[
            F.col(f.name).cast(f.dataType.simpleString()).alias(f.name)
            for f in FACT_EXPORT_SCHEMA.fields
        ]
    )


def months_between(first, last) -> list[str]:
    """Every 'YYYY-MM' from the month of ``first`` to that of ``last``."""
    year, mon = first.year, first.month
    out = []
    while (year, mon) <= (last.year, last.month):
        out.append(f"{year:04d}-{mon:02d}")
        year, mon = (year + 1, 1) if mon == 12 else (year, mon + 1)
    return out
