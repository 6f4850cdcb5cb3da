"""Ingest monthly trip files as they land, appending cleaned rows to ``fact_trips``.

The stream carries only the names of new files.  Each micro-batch reads its
files with the layout each of them has, cleans their rows against the month of
their own file and appends them to the warehouse's fact table.

The checkpoint records which files each batch holds.  A batch that was stopped
runs again on the same files after a restart, and the warehouse makes such a
repeat harmless, so no file is skipped or loaded twice.  There is no
watermark: late rows are loaded whenever they pass the month rule.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fareway.operators.cleaning import DEFAULT_RULES, CleaningRules, clean_trips
from fareway.operators.model import fact_rows
from fareway.plans.warehouse import Warehouse
from fareway.sources.trips import read_trip_table, union_trip_layouts, with_source_month

_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"

#: Files of one micro-batch.  Each batch writes the months it touches anew, so a few large ones cost least.
MAX_FILES = 1000


def _read_layouts(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Trips of files whose layouts may differ, in one scan for each layout."""
    layouts = defaultdict(list)
    for path in paths:
        layouts[spark.read.parquet(path).schema.json()].append(path)
    return union_trip_layouts(with_source_month(read_trip_table(spark, *alike)) for alike in layouts.values())


class FactLoader:
    """Loads the files of each micro-batch into a warehouse."""

    def __init__(self, warehouse: Warehouse, checkpoint: str, rules: CleaningRules = DEFAULT_RULES):
        self.warehouse = warehouse
        self.stream = hashlib.sha256(checkpoint.encode()).hexdigest()[:12]
        self.rules = rules
        self.saved: list[str] = []

    def __call__(self, files: DataFrame, batch_id: int) -> None:
        self.close()  # a new batch starts only after the one before is recorded
        paths = [row.path for row in files.select("path").collect()]
        if paths:
            rows = fact_rows(clean_trips(_read_layouts(self.warehouse.spark, paths), rules=self.rules))
            if copy := self.warehouse.append_batch(rows, f"{self.stream}_{batch_id}"):
                self.saved.append(copy)

    def close(self) -> None:
        """Drop the copies kept for a repeat of the last batch."""
        while self.saved:
            self.warehouse.forget(self.saved.pop())


def start_fact_stream(
    loader: FactLoader,
    landing: str,
    checkpoint: str,
    file_glob: str | None = None,
    max_files_per_trigger: int = MAX_FILES,
    available_now: bool = True,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Start the ingest query on a folder, or on a pattern of files and folders.

    With ``available_now`` it processes every file present and stops (a
    scheduled incremental load); otherwise it keeps polling the landing
    folder every ``processing_time``.
    """
    files = loader.warehouse.spark.readStream.format("binaryFile").schema(_FILE_SCHEMA)
    files = files.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        files = files.option("pathGlobFilter", file_glob)
    writer = (
        files.load(landing).select("path").writeStream.foreachBatch(loader).option("checkpointLocation", checkpoint)
    )
    trigger = {"availableNow": True} if available_now else {"processingTime": processing_time}
    return writer.trigger(**trigger).start()


def stream_trip_files_to_fact(
    warehouse: Warehouse,
    landing: str,
    checkpoint: str,
    file_glob: str | None = None,
    max_files_per_trigger: int = MAX_FILES,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Load every file that has landed so far, then return the whole fact table.

    Each landing folder has its own ``checkpoint``; a new stream needs a new one.
    """
    loader = FactLoader(warehouse, checkpoint, rules)
    start_fact_stream(loader, landing, checkpoint, file_glob, max_files_per_trigger).awaitTermination()
    loader.close()
    return warehouse.fact()
