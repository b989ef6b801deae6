"""nordvaer: weather-station observations on Spark.

Collects nested JSON readings for a list of coordinates, stores them as raw and
curated date-partitioned Parquet tables with daylight-saving-aware local time,
and computes the dashboard views and station analytics from those tables.

Sub-packages:

- ``functions``: Column-level helpers (time zones, geometry, formatting).
- ``sources``:   Reading and writing the station list, responses and tables.
- ``operators``: DataFrame-to-DataFrame transforms shared by batch and streaming.
- ``plans``:     Jobs that read the stored tables and compose the operators.
- ``streaming``: Structured Streaming versions of the ingest and hourly jobs.
"""

__version__ = "0.1.0"
