"""What state files are in, so that a job can tell which months changed since it last ran."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: The monthly file, or folder of files, that a path lies in.
MONTHLY_FILE = r"^(.*?([0-9]{4}-[0-9]{2})\.parquet)"
#: The partition of a pickup month that a path lies in.
MONTH_PARTITION = r"^(.*?/pickup_month=([0-9]{4}-[0-9]{2}))/"


def file_versions(spark: SparkSession, path: str, pattern: str = MONTHLY_FILE) -> DataFrame:
    """The version of each month's files under a path: ``month``, ``version`` and ``paths``.

    ``pattern`` finds the path of a month and, inside it, the month; other files are
    left out.  A version is a sum of hashes of names, sizes and times of change, so it
    changes with every file that is added, removed or rewritten.  Only the list of
    files is read, not what they hold.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    state = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return (
        files.select(
            F.regexp_extract("path", pattern, 2).alias("month"), F.regexp_extract("path", pattern, 1).alias("at"), state.alias("state")
        )
        .where("month != ''")
        .groupBy("month")
        .agg(F.sum("state").cast("string").alias("version"), F.array_sort(F.collect_set("at")).alias("paths"))
    )
