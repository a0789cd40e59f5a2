"""hazardlens: workplace-safety analytics on Spark.

Hazard reports (observations), their comments and behaviour checklists are
held as Parquet tables.  Every report, ranking, compliance grid, ingestion
step and bulk edit is a function from DataFrames to DataFrames, so Catalyst
plans the whole job and the work is spread over the cluster.

Subpackages:

* ``sources``   - declared schemas, table loading, ingestion of raw form posts,
                  exports and publishing of new table versions.
* ``functions`` - column expressions shared by the jobs (exact rounding,
                  form-field parsing, period bounds, distributed ranking).
* ``operators`` - the reports and edits themselves.
* ``plans``     - runnable jobs ``job(spark, root)`` that load the stored tables
                  under ``root`` and run one operator with its usual settings.
* ``streaming`` - the same ingestion and counters as Structured Streaming jobs.
"""

__version__ = "0.1.0"
