"""Jobs: each reads the stored tables from a folder and returns a DataFrame.

Every job takes ``(spark, tables_dir, ...)`` where ``tables_dir`` holds one
Parquet dataset per table (``observations.parquet``, ``poll_responses.parquet``,
``raw_readings.parquet``, ``station_points.parquet``).  Jobs that write put
their output in a new folder under the session's shared checkpoint folder.
"""
