"""Ingest jobs: station list, request plan, campaign gate, triage and the two layers.

The hourly ingest parses each batch of responses once: the triaged batch
(with its parsed body as a VARIANT column) is written to a staging folder, and
the raw layer, the curated table and the quarantine are all fed from it.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nordvaer.functions.text import request_url
from nordvaer.functions.timeutil import instant_to_local, local_date, local_hour, utc_date
from nordvaer.operators import payload as P
from nordvaer.operators.maintenance import overwrite_partitions
from nordvaer.schemas import CURATED_COLUMNS, RAW_CORE_COLUMNS, REJECT_REASONS
from nordvaer.session import run_dir
from nordvaer.sources.provider import fetch_observations as provider_fetch
from nordvaer.sources.provider import http_transport
from nordvaer.sources.tables import (
    append_observations,
    partitioned_write,
    path_exists,
    read_curated_layer,
    read_responses,
    read_station_csv,
    read_station_points,
)

# The collection campaign: polls start on this date and run for this many days.
CAMPAIGN_START = "2025-06-28"
CAMPAIGN_DAYS = 30
DEFAULT_RUN_DATE = "2025-07-01"
DEFAULT_BASE_URL = "https://feed.wx-provider.example/v1/current"


def _date(d) -> _dt.date:
    return d if isinstance(d, _dt.date) else _dt.date.fromisoformat(str(d))


def campaign_day(day, start=CAMPAIGN_START):
    """Whole calendar days from ``start`` to ``day``, counted from 1."""
    return F.datediff(F.col(day) if isinstance(day, str) else day, F.lit(_date(start))) + 1


def campaign_open(run_date, start=CAMPAIGN_START, max_days: int = CAMPAIGN_DAYS) -> bool:
    """The campaign admits a run on ``run_date``: fewer than ``max_days`` days after start.

    There is no lower bound; a date before the start passes.
    """
    return (_date(run_date) - _date(start)).days < max_days


# ---------------------------------------------------------------------------
# Station list and request plan.

def station_list_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listed point with its coordinates as doubles, duplicates kept.

    The list is read with a declared schema that binds columns by name, so a
    list with ``lon`` before ``lat`` gives the same rows.
    """
    return read_station_points(spark, tables_dir).select("point_id", "lat", "lon")


def request_plan(points: DataFrame, run_date=DEFAULT_RUN_DATE, start=CAMPAIGN_START,
                 max_days: int = CAMPAIGN_DAYS, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """One request per listed point for a run on ``run_date``, gated by the campaign.

    The gate depends only on the dates, so it is decided before any data is
    read: a closed campaign yields an empty plan.  The address carries no
    access key; the sender adds it.
    """
    plan = points.select(
        "point_id",
        F.col("lat").alias("lat_provided"),
        F.col("lon").alias("lon_provided"),
        request_url(base_url, "lat", "lon").alias("url"),
        (F.lit((_date(run_date) - _date(start)).days + 1)).cast("int").alias("campaign_day"),
    )
    if not campaign_open(run_date, start, max_days):
        return plan.limit(0)
    return plan


def poll_request_plan(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """One hourly run's request list from the station list."""
    return request_plan(station_list_load(spark, tables_dir), run_date)


def fetch_observations(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       run_date=DEFAULT_RUN_DATE, base_url: str = DEFAULT_BASE_URL,
                       api_key: str | None = None, transport=None, concurrency: int = 8) -> DataFrame:
    """Send one run's requests to the provider and store each answer or error as a response row.

    ``transport`` defaults to an HTTP GET with ``api_key`` added to each
    address.  Returns the stored responses, ready for the triage.
    """
    out = out_dir or run_dir(spark, "fetch_observations")
    plan = request_plan(station_list_load(spark, tables_dir), run_date, base_url=base_url)
    send = transport or http_transport(api_key)
    return provider_fetch(spark, plan, send, f"{out}/responses", concurrency)


# ---------------------------------------------------------------------------
# Campaign gate and poll labels.

def campaign_window(spark: SparkSession, tables_dir: str, start=CAMPAIGN_START,
                    max_days: int = CAMPAIGN_DAYS) -> DataFrame:
    """Polls the campaign admits, numbered by campaign day (UTC calendar days)."""
    r = read_responses(spark, tables_dir)
    day = campaign_day(utc_date("polled_at"), start)
    return (r.select("response_id", "polled_at", day.cast("int").alias("campaign_day"))
             .filter(F.col("campaign_day") <= max_days))


def poll_hour_labels(spark: SparkSession, tables_dir: str, zone: str = "Europe/Oslo") -> DataFrame:
    """Each poll's local run hour as ``YYYY-MM-DD HH:00`` (daylight saving applied).

    Built from the zone-less local time, so the session time zone plays no part.
    """
    local = instant_to_local("polled_at", zone)
    label = F.concat(local_date(local).cast("string"), F.lit(" "),
                     F.lpad(local_hour(local).cast("string"), 2, "0"), F.lit(":00"))
    return read_responses(spark, tables_dir).select("response_id", label.alias("hour_label"))


# ---------------------------------------------------------------------------
# Triage and the reports built on it.

def response_triage(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Classify every stored response; write rejects to a quarantine.

    Returns one row per response: ``response_id``, ``accepted``, ``reason``.
    The quarantine (written to ``out_dir/quarantine``) keeps each rejected
    response with its reason and with access keys redacted from the error.
    """
    out = out_dir or run_dir(spark, "response_triage")
    triaged = stage_triaged(spark, read_responses(spark, tables_dir), f"{out}/staged")
    P.quarantine_rows(triaged).write.mode("overwrite").parquet(f"{out}/quarantine")
    return P.triage_report(triaged)


def stage_triaged(spark: SparkSession, responses: DataFrame, path: str) -> DataFrame:
    """Triage and parse a batch once, write it, and read the staged copy back."""
    P.with_triage(responses).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _reason_counts() -> list:
    return [F.count(F.when(F.col("reason") == r, 1)).alias(r) for r in REJECT_REASONS]


def failure_rate_by_point(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per requested point: requests, accepted, one count per reason, failure share."""
    t = P.with_triage(read_responses(spark, tables_dir)).select("point_id", "accepted", "reason")
    return (t.groupBy("point_id")
             .agg(F.count(F.lit(1)).alias("requests"),
                  F.count(F.when(F.col("accepted"), 1)).alias("accepted"),
                  *_reason_counts())
             .withColumn("failure_share",
                         (F.col("requests") - F.col("accepted")) / F.col("requests")))


def fetch_lag_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC poll date: count, min, max, mean and 95th-percentile lag in seconds.

    The percentile is exact (the smallest lag with at least 95% of lags at or
    below it); Spark's discrete percentile keeps one counter per distinct lag
    second, which stays small however many rows a date has.
    """
    lag = P.observation_lag(P.accepted_rows(P.with_triage(read_responses(spark, tables_dir))))
    return (lag.groupBy(utc_date("polled_at").alias("poll_date"))
               .agg(F.count(F.lit(1)).alias("responses"),
                    F.min("lag_s").alias("min_lag_s"),
                    F.max("lag_s").alias("max_lag_s"),
                    F.avg("lag_s").alias("mean_lag_s"),
                    F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY lag_s)")
                     .cast("long").alias("p95_lag_s")))


def stale_readings(spark: SparkSession, tables_dir: str, max_lag_s: int = 7200) -> DataFrame:
    """Accepted responses whose observation is more than ``max_lag_s`` older than the poll."""
    lag = P.observation_lag(P.accepted_rows(P.with_triage(read_responses(spark, tables_dir))))
    return (lag.filter(F.col("lag_s") > max_lag_s)
               .select("response_id", "point_id", "polled_at", "dt", "lag_s"))


def replayed_response_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collapse polls stored more than once: earliest id and number of copies.

    Rows equal in point, poll time, status, body and error (NULL equal to
    NULL) are one poll.  Partial aggregation removes copies within each task
    before the shuffle.
    """
    r = read_responses(spark, tables_dir)
    return (r.groupBy("point_id", "polled_at", "status", "body", "error")
             .agg(F.min("response_id").alias("response_id"), F.count(F.lit(1)).alias("copies"))
             .select("response_id", "point_id", "polled_at", "copies"))


# ---------------------------------------------------------------------------
# Raw layer and curated table.

RAW_FIELDS_SCHEMA = "path string, name string, type string, recorded timestamp"


def recorded_columns(spark: SparkSession, layer: str) -> dict[str, tuple[str, str]]:
    """Column and type of every path stored in the raw layer so far, in the order of their first sight.

    The record lies in the layer's folder ``_fields``, which readers of the rows
    pass over.  It has one row per field, not per batch or file.
    """
    if not path_exists(spark, f"{layer}/_fields"):
        return {}
    rows = spark.read.schema(RAW_FIELDS_SCHEMA).parquet(f"{layer}/_fields").collect()
    found: dict[str, tuple[str, str]] = {}
    for row in sorted(rows, key=lambda r: (r["recorded"], r["path"])):
        found.setdefault(row["path"], (row["name"], row["type"]))
    return found


def flatten_for_layer(accepted: DataFrame, layer: str) -> DataFrame:
    """Raw-layer rows with the columns that the layer at ``layer`` has for their fields; new fields are recorded."""
    spark = accepted.sparkSession
    known = recorded_columns(spark, layer)
    columns = P.raw_columns(P.discover_leaves(accepted), known)
    now = _dt.datetime.now(_dt.timezone.utc)
    new = [(path, *column, now) for path, column in columns.items() if path not in known]
    if new:
        spark.createDataFrame(new, RAW_FIELDS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{layer}/_fields")
    return P.flatten_payload(accepted, columns)


def write_raw(staged: DataFrame, path: str) -> bool:
    """Append accepted, flattened responses to the raw layer, one partition per UTC day.

    Columns may differ between batches; readers merge them by name.  Nothing
    is written when no response is accepted.
    """
    accepted = P.accepted_rows(staged)
    if accepted.isEmpty():
        return False
    partitioned_write(flatten_for_layer(accepted, path), "ingest_date").mode("append").parquet(path)
    return True


def read_raw_layer(spark: SparkSession, path: str, dates: list | None = None) -> DataFrame:
    """The raw layer, or only its rows of the given ingest ``dates``; core columns first.

    Columns and types come from the layer's record, so no file is opened to learn
    them, and only the folders of the chosen dates are read.
    """
    columns = recorded_columns(spark, path)
    if not columns:
        return spark.createDataFrame([], "ingest_date date")
    fields = [f"`{name}` {dtype}" for name, dtype in columns.values()]
    raw = spark.read.schema(", ".join([*fields, "lat_provided double, lon_provided double, ingest_date date"])).parquet(path)
    if dates is not None:
        raw = raw.filter(F.col("ingest_date").isin([_date(d) for d in dates]))
    rest = [c for c in raw.columns if c not in (*RAW_CORE_COLUMNS, *P.RAW_PLACE_COLUMNS)]
    return raw.select(*RAW_CORE_COLUMNS, *P.RAW_PLACE_COLUMNS, *(F.col(f"`{c}`") for c in rest))


def record_fields(accepted: DataFrame, path: str) -> None:
    """Record the fields of whole days of accepted responses; a day recorded again replaces its record."""
    overwrite_partitions(P.fields_by_day(accepted), path, "day")


def raw_field_registry(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every field that the provider has sent, with its type at first sight and the values that do not fit it."""
    out = out_dir or run_dir(spark, "raw_field_registry")
    record_fields(P.accepted_rows(stage_triaged(spark, read_responses(spark, tables_dir), f"{out}/staged")), f"{out}/fields")
    if not path_exists(spark, f"{out}/fields"):
        return spark.createDataFrame([], "field string, type string, first_day date, last_day date, values long, misfits long")
    return P.field_registry(spark.read.parquet(f"{out}/fields"))


def write_curated(staged: DataFrame, path: str) -> bool:
    """Append accepted responses as curated rows, by column name, partitioned by date."""
    return append_observations(P.curate(P.accepted_rows(staged)), path)


def raw_layer_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flatten accepted responses into the raw layer and read it back."""
    out = out_dir or run_dir(spark, "raw_layer_ingest")
    staged = stage_triaged(spark, read_responses(spark, tables_dir), f"{out}/staged")
    write_raw(staged, f"{out}/raw")
    return read_raw_layer(spark, f"{out}/raw")


def curated_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Turn accepted responses into curated rows, append them, and read the table back."""
    out = out_dir or run_dir(spark, "curated_ingest")
    staged = stage_triaged(spark, read_responses(spark, tables_dir), f"{out}/staged")
    write_curated(staged, f"{out}/observations")
    return read_curated_layer(spark, f"{out}/observations")


def ingest_runs(spark: SparkSession, responses: DataFrame, out_dir: str,
                start=CAMPAIGN_START, max_days: int = CAMPAIGN_DAYS) -> DataFrame:
    """Ingest every campaign run in one pass and report each run.

    A run is the poll time truncated to the UTC hour.  Runs on or after day
    ``max_days`` of the campaign are dropped before anything is parsed or
    written.  The admitted batch is triaged once; accepted rows go to the raw
    layer and the curated table, rejected ones to the quarantine.  A run with
    no accepted row adds nothing to either layer but still has a report row.
    Sink failures propagate to the caller.
    """
    gated = (responses
             .withColumn("run_hour", F.timestamp_seconds(F.floor(F.unix_seconds("polled_at") / 3600) * 3600))
             .filter(campaign_day(utc_date("polled_at"), start) <= max_days))
    staged = stage_triaged(spark, gated, f"{out_dir}/staged")
    write_raw(staged, f"{out_dir}/raw")
    write_curated(staged, f"{out_dir}/observations")
    P.quarantine_rows(staged).write.mode("append").parquet(f"{out_dir}/quarantine")
    return (staged.groupBy("run_hour")
                  .agg(F.count(F.lit(1)).alias("requests"),
                       F.count(F.when(F.col("accepted"), 1)).alias("accepted"),
                       *_reason_counts()))


def hourly_ingest_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the hourly ingest for every campaign run and report accepted and rejected counts."""
    out = out_dir or run_dir(spark, "hourly_ingest_run")
    return ingest_runs(spark, read_responses(spark, tables_dir), out)


def run_station_list(spark: SparkSession, station_csv: str, ask, out_dir: str, run_date=DEFAULT_RUN_DATE,
                     start=CAMPAIGN_START, max_days: int = CAMPAIGN_DAYS,
                     base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """One hourly run, from the station list file to the raw layer and the curated table.

    ``ask(plan, path)`` sends the planned requests once, stores the responses at
    ``path`` and returns them.  A closed campaign plans, sends and stores
    nothing.  Accepted answers are appended to both layers, the others go to
    the quarantine.  Returns one row per request: ``point_id``, ``polled_at``,
    ``accepted``, ``reason`` and the curated columns, of which a rejected
    request has only its coordinates.
    """
    run = f"{out_dir}/runs/{uuid.uuid4().hex}"
    plan = request_plan(read_station_csv(spark, station_csv), run_date, start, max_days, base_url)
    staged = stage_triaged(spark, ask(plan, f"{run}/responses"), f"{run}/staged")
    write_raw(staged, f"{out_dir}/raw")
    write_curated(staged, f"{out_dir}/observations")
    P.quarantine_rows(staged).write.mode("append").parquet(f"{out_dir}/quarantine")
    answered = staged.withColumn("payload", F.when(F.col("accepted"), F.col("payload")))
    return P.curate(answered, keep=("point_id", "polled_at", "accepted", "reason"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names).

TRIAGE_REASON_SQL = """CASE
  WHEN status IS NULL OR error IS NOT NULL THEN 'transport_error'
  WHEN status < 200 OR status > 299 THEN 'http_error'
  WHEN body IS NULL THEN 'bad_json'
  WHEN NOT json_valid(body) THEN 'bad_json'
  WHEN json_type(body) <> 'OBJECT' THEN 'bad_json'
  WHEN json_type(body, '$.weather') IS DISTINCT FROM 'ARRAY' THEN 'no_condition'
  WHEN json_array_length(body, '$.weather') = 0 THEN 'no_condition'
  WHEN json_type(body, '$.weather[0]') IS DISTINCT FROM 'OBJECT' THEN 'no_condition'
END"""

TRIAGED_SQL = f"SELECT *, {TRIAGE_REASON_SQL} AS reason FROM poll_responses"

ACCEPTED_SQL = f"SELECT * FROM ({TRIAGED_SQL}) t WHERE reason IS NULL"

RESPONSE_TRIAGE_SQL = f"SELECT response_id, reason IS NULL AS accepted, reason FROM ({TRIAGED_SQL}) t"

CURATED_FROM_ACCEPTED_SQL = f"""
SELECT name, dt,
  CAST(timezone('Europe/Oslo', to_timestamp(dt)) AS DATE) AS Date_LTC,
  CAST(hour(timezone('Europe/Oslo', to_timestamp(dt))) AS INTEGER) AS Hour_LTC,
  lat_provided, lon_provided, lat_api, lon_api, Temperature, Pressure, Humidity,
  Wind_speed, Wind_Deg, Wind_Gust, Rain_1h, Weather_description
FROM (
  SELECT json_extract_string(body, '$.name') AS name,
    CAST(json_extract(body, '$.dt') AS BIGINT) AS dt,
    lat_provided, lon_provided,
    CAST(json_extract(body, '$.coord.lat') AS DOUBLE) AS lat_api,
    CAST(json_extract(body, '$.coord.lon') AS DOUBLE) AS lon_api,
    CAST(json_extract(body, '$.main.temp') AS DOUBLE) AS Temperature,
    CAST(json_extract(body, '$.main.pressure') AS DOUBLE) AS Pressure,
    CAST(json_extract(body, '$.main.humidity') AS DOUBLE) AS Humidity,
    CAST(json_extract(body, '$.wind.speed') AS DOUBLE) AS Wind_speed,
    CAST(json_extract(body, '$.wind.deg') AS DOUBLE) AS Wind_Deg,
    CAST(json_extract(body, '$.wind.gust') AS DOUBLE) AS Wind_Gust,
    CAST(json_extract(body, '$.rain."1h"') AS DOUBLE) AS Rain_1h,
    json_extract_string(body, '$.weather[0].description') AS Weather_description
  FROM ({ACCEPTED_SQL}) a
) c
"""

CURATED_INGEST_SQL = CURATED_FROM_ACCEPTED_SQL

_UTC_DAY = "CAST(timezone('UTC', polled_at) AS DATE)"

CAMPAIGN_WINDOW_SQL = f"""
SELECT response_id, polled_at,
       CAST(date_diff('day', DATE '{CAMPAIGN_START}', {_UTC_DAY}) + 1 AS INTEGER) AS campaign_day
FROM poll_responses
WHERE date_diff('day', DATE '{CAMPAIGN_START}', {_UTC_DAY}) < {CAMPAIGN_DAYS}
"""

POLL_HOUR_LABELS_SQL = """
SELECT response_id, strftime(timezone('Europe/Oslo', polled_at), '%Y-%m-%d %H:00') AS hour_label
FROM poll_responses
"""

STATION_LIST_LOAD_SQL = "SELECT point_id, lat, lon FROM station_points"

POLL_REQUEST_PLAN_SQL = f"""
SELECT point_id, lat AS lat_provided, lon AS lon_provided,
       '{DEFAULT_BASE_URL}?lat=' || coalesce(CAST(lat AS VARCHAR), 'nan')
         || '&lon=' || coalesce(CAST(lon AS VARCHAR), 'nan') AS url,
       CAST(date_diff('day', DATE '{CAMPAIGN_START}', DATE '{DEFAULT_RUN_DATE}') + 1 AS INTEGER) AS campaign_day
FROM station_points
WHERE date_diff('day', DATE '{CAMPAIGN_START}', DATE '{DEFAULT_RUN_DATE}') < {CAMPAIGN_DAYS}
"""

_REASON_COUNTS_SQL = ", ".join(
    f"count(*) FILTER (WHERE reason = '{r}') AS {r}" for r in REJECT_REASONS)

FAILURE_RATE_BY_POINT_SQL = f"""
SELECT point_id, count(*) AS requests, count(*) FILTER (WHERE reason IS NULL) AS accepted,
       {_REASON_COUNTS_SQL},
       (count(*) - count(*) FILTER (WHERE reason IS NULL)) / count(*) AS failure_share
FROM ({TRIAGED_SQL}) t GROUP BY point_id
"""

HOURLY_INGEST_RUN_SQL = f"""
SELECT to_timestamp(floor(epoch(polled_at) / 3600) * 3600) AS run_hour,
       count(*) AS requests, count(*) FILTER (WHERE reason IS NULL) AS accepted,
       {_REASON_COUNTS_SQL}
FROM ({TRIAGED_SQL}) t
WHERE date_diff('day', DATE '{CAMPAIGN_START}', {_UTC_DAY}) < {CAMPAIGN_DAYS}
GROUP BY 1
"""

RAW_FIELD_REGISTRY_SQL = f"""
WITH leaves AS (
  SELECT {_UTC_DAY} AS day, response_id, replace(replace(substr(fullkey, 3), 'weather[0].', 'weather.'), '"', '') AS field,
    CASE WHEN type = 'VARCHAR' THEN 'text' WHEN type = 'BOOLEAN' THEN 'boolean' ELSE 'number' END AS kind
  FROM ({ACCEPTED_SQL}) a, json_tree(a.body) t WHERE t.type NOT IN ('OBJECT', 'ARRAY', 'NULL')),
typed AS (
  SELECT *, first_value(kind) OVER (PARTITION BY field ORDER BY day, response_id) AS first_kind
  FROM leaves WHERE NOT contains(field, '['))
SELECT field, first_kind AS type, min(day) AS first_day, max(day) AS last_day, count(*) AS "values",
       count(*) FILTER (WHERE kind <> first_kind) AS misfits
FROM typed GROUP BY field, first_kind
"""

_LAG_SQL = f"""
SELECT response_id, point_id, polled_at, CAST(json_extract(body, '$.dt') AS BIGINT) AS dt,
       CAST(floor(epoch(polled_at)) AS BIGINT) - CAST(json_extract(body, '$.dt') AS BIGINT) AS lag_s
FROM ({ACCEPTED_SQL}) a
WHERE json_type(body, '$.dt') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
"""

STALE_READINGS_SQL = f"SELECT response_id, point_id, polled_at, dt, lag_s FROM ({_LAG_SQL}) l WHERE lag_s > 7200"

FETCH_LAG_PROFILE_SQL = f"""
WITH l AS (SELECT {_UTC_DAY} AS poll_date, lag_s FROM ({_LAG_SQL}) x),
r AS (SELECT poll_date, lag_s,
             row_number() OVER (PARTITION BY poll_date ORDER BY lag_s) AS rn,
             count(*) OVER (PARTITION BY poll_date) AS n FROM l)
SELECT poll_date, count(*) AS responses, min(lag_s) AS min_lag_s, max(lag_s) AS max_lag_s,
       avg(lag_s) AS mean_lag_s, min(lag_s) FILTER (WHERE rn >= ceil(0.95 * n)) AS p95_lag_s
FROM r GROUP BY poll_date
"""

REPLAYED_RESPONSE_DEDUPE_SQL = """
SELECT min(response_id) AS response_id, point_id, polled_at, count(*) AS copies
FROM poll_responses GROUP BY point_id, polled_at, status, body, error
"""
