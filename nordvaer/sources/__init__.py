"""Sources and sinks: the station list, stored responses and Parquet tables."""
