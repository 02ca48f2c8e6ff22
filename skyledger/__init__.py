"""skyledger: load nested launch-registry feeds into related tables and report on them with Spark.

The package is organised by role:

* ``sources``    read stored tables, feed tables and landed JSON lines;
* ``functions``  column-level transforms (flags, JSON text, date parts, tokens, rounding);
* ``operators``  DataFrame-to-DataFrame building blocks (flatten, merge, rank, graph);
* ``plans``      the named jobs and reports, each a function of ``(spark, tables_dir)``;
* ``streaming``  Structured Streaming versions of the load and of the running reports.
"""

__all__ = ["session", "schemas"]
