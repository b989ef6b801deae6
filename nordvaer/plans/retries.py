"""An hourly run that finishes in spite of rate limits, faults and stops.

The run keeps a journal of answers by attempt.  Requests go out in parts, and each
part's answers are stored before the next is sent, so a run started again asks only
what has no stored answer.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nordvaer.functions.text import redact_keys
from nordvaer.operators import payload as P
from nordvaer.plans.ingest import flatten_for_layer
from nordvaer.sources.tables import curated_projection, path_exists
from nordvaer.streaming.batches import append_batch

MOST_ATTEMPTS = 3


def run_journal(spark: SparkSession, out_dir: str, run: str) -> DataFrame | None:
    """The stored answers of a run with ``attempt``, ``accepted`` and ``reason``; None before the first."""
    path = f"{out_dir}/journal/{run}"
    return spark.read.parquet(path) if path_exists(spark, path) else None


def _due(plan: DataFrame, answers: DataFrame | None, attempt: int) -> DataFrame:
    """Requests whose last answer was rejected and that have none for this attempt yet."""
    if answers is None:
        return plan
    if attempt > 1:
        rejected = answers.filter((F.col("attempt") == attempt - 1) & ~F.col("accepted"))
        plan = plan.join(rejected.select("point_id"), "point_id", "left_semi")
    return plan.join(answers.filter(F.col("attempt") == attempt).select("point_id"), "point_id", "left_anti")


def finish_run(spark: SparkSession, plan: DataFrame, ask, out_dir: str, run: str,
               most_attempts: int = MOST_ATTEMPTS, parts: int = 4) -> DataFrame:
    """Ask every point of ``plan`` until its answer is accepted or the attempts are used up.

    ``ask(requests, path)`` sends the requests once, stores the responses at ``path``
    and returns them; ``requests`` is a part of the plan with ``attempt``.  ``run``
    names the run: started again under that name it goes on where it stopped.
    Access keys in errors are redacted before anything is stored.

    When all answers are in, the accepted ones go to ``raw`` and ``observations`` and
    the points still rejected to ``quarantine``, each under the run's name, so that
    doing it again replaces them.  Returns one row per attempt: ``point_id``,
    ``attempt``, ``status``, ``accepted`` and ``reason``.
    """
    part = F.pmod(F.xxhash64("point_id"), F.lit(parts))
    for attempt in range(1, most_attempts + 1):
        for number in range(parts):
            due = _due(plan.filter(part == number), run_journal(spark, out_dir, run), attempt).withColumn("attempt", F.lit(attempt))
            if due.isEmpty():
                continue
            answered = ask(due, f"{out_dir}/answers/{run}-{uuid.uuid4().hex}").withColumn("error", redact_keys("error"))
            (P.with_triage(answered).withColumn("attempt", F.lit(attempt))
             .write.mode("append").parquet(f"{out_dir}/journal/{run}"))
    answers = run_journal(spark, out_dir, run)
    if answers is None:
        return spark.createDataFrame([], "point_id long, attempt int, status int, accepted boolean, reason string")
    accepted = P.accepted_rows(answers)
    if not accepted.isEmpty():
        append_batch(flatten_for_layer(accepted, f"{out_dir}/raw"), run, f"{out_dir}/raw", "ingest_date")
        append_batch(curated_projection(P.curate(accepted)), run, f"{out_dir}/observations", "Date_LTC")
    given_up = answers.filter(~F.col("accepted") & (F.col("attempt") == most_attempts))
    append_batch(P.quarantine_rows(given_up), run, f"{out_dir}/quarantine")
    return answers.select("point_id", "attempt", "status", "accepted", "reason")
