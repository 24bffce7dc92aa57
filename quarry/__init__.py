"""quarry: DataFrame jobs for log mining, ad analytics, star-schema and BI
reports, n-gram trends, recommendations, search, keyed tables, statistics,
machine learning and micro-batch streams, all planned and run by Spark.

Sub-packages:

* ``sources``   - readers and writers (text, delimited, sequence files, JSON,
  Avro, LIBSVM, JDBC, partitioned and bucketed tables).
* ``functions`` - column expressions shared by jobs (tokenizers, log patterns,
  date text helpers).
* ``operators`` - DataFrame -> DataFrame building blocks (multi-way joins,
  set operations, ordering, keyed-table snapshots, graph fan-out, statistics).
* ``plans``     - the named jobs: each takes ``(spark, data_dir)``, reads the
  tables it needs and returns the result DataFrame.
* ``streaming`` - Structured Streaming jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
