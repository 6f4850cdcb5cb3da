"""Jobs that chain operators with table writes.

* ``warehouse``       - the star schema as managed tables: loads, month
  reloads, year deletes, re-clustering and exports.
* ``backfill``        - clean and load the twelve months of a year, month by month.
* ``dashboard``       - every dashboard answer for one month selection from one
  checkpointed cube, as separate frames or one long report.
* ``dashboard_jobs``, ``warehouse_jobs``, ``profiling_jobs`` - the named jobs,
  each a function of (spark, data folder), with the SQL statement of each
  result beside it.
* ``result_sql``      - shared pieces of those SQL statements.
"""
