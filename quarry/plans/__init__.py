"""Named jobs. Each public function takes ``(spark, data_dir)``, reads the
Parquet tables it needs from ``data_dir`` and returns the result DataFrame.
Where SQL can state the result, the module keeps that SQL beside the job as a
constant named ``<JOB>_SQL`` (DuckDB dialect, over the same tables as views);
the test suite runs both and compares them."""
