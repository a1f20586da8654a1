"""popreg: population-register analytics on Spark.

The library turns a national population register (a snapshot table plus
delivered change files), the areas of its cities and the logs of a
vector-addition benchmark into DataFrames of statistics, rankings, tests
and models.  Every job is a plain function from DataFrames to DataFrames,
so Catalyst sees one logical plan per query and can prune, push down and
pick join strategies on its own.

Packages:

* ``sources``   - readers for the raw inputs (Parquet tables, tab-separated
  dumps, change-file lines, console logs of benchmark runs).
* ``functions`` - column expressions shared by the jobs (birth fields, age
  bands, keyed hashing, statistical tails).
* ``operators`` - the reusable DataFrame operators (ranking, demographics,
  migration, Naive Bayes, trends, quality checks, change merging, ...).
* ``plans``     - the named jobs: each takes ``(spark, data_dir)``, reads the
  tables it needs and returns the result DataFrame.
* ``streaming`` - Structured Streaming jobs that keep results current while
  files arrive.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
