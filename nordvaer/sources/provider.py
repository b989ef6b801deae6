"""Sending the planned weather requests to the provider, from the executors.

Each planned request becomes exactly one response row: the answer's status
and body, or the transport error, with the time it was sent.  A failed
request affects only its own row.  Requests are spread over ``concurrency``
tasks, which caps how many are in flight against the provider at once.

The responses are written once and read back, so later steps never send the
requests again by re-evaluating the plan.  A task that is retried after an
executor loss sends its requests again; only the successful attempt's rows
are kept.
"""

from __future__ import annotations

import datetime as _dt
import urllib.error
import urllib.request
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nordvaer.schemas import RESPONSES_SCHEMA

# url -> (HTTP status or None, body or None, transport error or None)
Transport = Callable[[str], tuple]

SENT_SCHEMA = ("point_id long, lat_provided double, lon_provided double, polled_at timestamp, "
               "status int, body string, error string")


def http_transport(api_key: str | None = None, timeout_s: float = 10.0) -> Transport:
    """A transport that sends a GET per address, adding the access key if one is given.

    An HTTP error status is an answer (status and body kept); anything that
    prevents an answer is a transport error.  The key never appears in a
    stored error.
    """
    def send(url: str) -> tuple:
        full = f"{url}&appid={api_key}" if api_key else url
        try:
            with urllib.request.urlopen(full, timeout=timeout_s) as resp:
                return int(resp.status), resp.read().decode("utf-8", "replace"), None
        except urllib.error.HTTPError as e:
            return int(e.code), e.read().decode("utf-8", "replace"), None
        except Exception as e:  # any failure to get an answer is stored, not raised
            message = f"{type(e).__name__}: {e}"
            if api_key:
                message = message.replace(api_key, "***")
            return None, None, message
    return send


def _sender(transport: Transport):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            sent_at, status, body, error = [], [], [], []
            for url in pdf["url"]:
                sent_at.append(_dt.datetime.now(_dt.timezone.utc))
                try:
                    s, b, e = transport(url)
                except Exception as exc:  # a broken transport still gives one row per request
                    s, b, e = None, None, f"{type(exc).__name__}: {exc}"
                status.append(s)
                body.append(b)
                error.append(e)
            yield pd.DataFrame({
                "point_id": pdf["point_id"], "lat_provided": pdf["lat_provided"],
                "lon_provided": pdf["lon_provided"], "polled_at": pd.to_datetime(sent_at, utc=True),
                "status": pd.array(status, dtype="Int32"), "body": body, "error": error,
            })
    return run


def fetch_observations(spark: SparkSession, plan: DataFrame, transport: Transport, out_path: str,
                       concurrency: int = 8) -> DataFrame:
    """Send every request of ``plan`` and store one response row each at ``out_path``.

    ``plan`` has ``point_id``, ``lat_provided``, ``lon_provided`` and ``url``.
    ``out_path`` must not exist yet.  Response ids are hashes of the run and
    the row, so stored runs do not share them.  Returns the stored
    responses read back, with the columns of the response table.
    """
    sent = plan.select("point_id", "lat_provided", "lon_provided", "url") \
               .repartition(concurrency).mapInPandas(_sender(transport), SENT_SCHEMA)
    run = uuid.uuid4().hex
    sent.withColumn("response_id", F.xxhash64(F.lit(run), F.monotonically_increasing_id())) \
        .select(*RESPONSES_SCHEMA.fieldNames()).write.parquet(out_path)
    return spark.read.schema(RESPONSES_SCHEMA).parquet(out_path)
