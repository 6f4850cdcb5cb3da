"""Cut a plan's lineage with a copy in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fareway.session import new_work_dir, shared_dir


def stored(df: DataFrame) -> DataFrame:
    """The same rows, read back from the folder named by ``spark.checkpoint.dir``.

    The files are on storage that all executors share, so a lost executor costs
    no recomputation, and Spark removes them once nothing refers to the frame
    (``spark.cleaner.referenceTracking.cleanCheckpoints``).
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """The same rows, read back from Parquet files in the shared folder.

    Spark knows the size of such a table, so it broadcasts it in a join if it is
    small enough by the session's own threshold and shuffles it otherwise.
    """
    folder = new_work_dir(df.sparkSession, "table")
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)
