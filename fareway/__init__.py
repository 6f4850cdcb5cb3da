"""fareway: monthly taxi-trip records on Spark.

Reads monthly trip files whose layouts drift over the years, drops invalid
trips, loads a month-partitioned star schema and answers the dashboard's
questions (daily volume, revenue by pickup zone, trip duration, incident rate
and cost per mile) for any set of months.  Every step is a DataFrame
transformation or a Spark SQL table command, so the same code runs on a laptop
and on a cluster.

Package layout:

* ``sources``    - readers for trip files, trip tables and the zone lookup.
* ``functions``  - column expressions (month keys, durations, labels, ...).
* ``operators``  - DataFrame -> DataFrame steps: cleaning, modelling,
  analytics and profiling.
* ``plans``      - jobs that chain operators with table writes: the warehouse,
  the yearly backfill, the dashboard report and the registered jobs.
* ``streaming``  - Structured Streaming ingest of arriving trip files.
"""

__version__ = "0.1.0"
