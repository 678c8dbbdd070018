"""Variants of the streaming totals job, run against the archived orders topic."""

from __future__ import annotations

from itertools import islice
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from ordertide.config import GUARDED, LENIENT, UTC_ONLY, JobConfig, OrderRules
from ordertide.jobs.drain import drain
from ordertide.plans import sql_views as sql
from ordertide.sources.archive import Archive
from ordertide.streaming.exact_totals import ExactTotalsJob
from ordertide.streaming.totals_job import TotalsJob

Job = TypeVar("Job", bound=TotalsJob)


def _run_job(
    job_class: type[Job],
    archive: Archive,
    rules: OrderRules,
    output_dir: str | None,
    runs: int | None = None,
) -> Job:
    """Run a streaming job while replaying the whole topic in chunks.

    Each chunk covers a range of arrival times. Set ``runs`` only if chunk boundaries cannot affect
    the result: it requests at least that many evenly split chunks. Each run is a new job restored
    only from saved state, and every run but the last stops after one chunk.
    """
    folder = archive.output_folder(output_dir, "order_messages")
    chunks = archive.in_arrival_order("order_messages", folder, even_parts=runs)
    config = JobConfig(
        f"{folder}/state",
        folder=folder,
        orders_topic=chunks.path,
        rules=rules,
        trigger_seconds=0,
    )
    for max_chunks in [1] * ((runs or 1) - 1) + [None]:
        job = job_class(archive.spark, config)
        job.start().work_through(islice(chunks, max_chunks))
    return job


def order_totals_stream(
    spark: SparkSession, archive: str, output_dir: str | None = None
) -> DataFrame:
    """Run the main job and read its closed minute totals per country from the output topic."""
    return _run_job(TotalsJob, Archive(spark, archive), LENIENT, output_dir).published()


def order_totals_guarded_stream(
    spark: SparkSession, archive: str, output_dir: str | None = None
) -> DataFrame:
    """Run the main job, quarantining invalid and future-dated messages so they close no windows."""
    return _run_job(TotalsJob, Archive(spark, archive), GUARDED, output_dir).published()


def order_totals_resume(
    spark: SparkSession, archive: str, output_dir: str | None = None
) -> DataFrame:
    """Run the exact totals job with a restart halfway through the topic."""
    return _run_job(
        ExactTotalsJob, Archive(spark, archive), LENIENT, output_dir, runs=2
    ).published()


_KEPT_IN_CLOSED_WINDOWS = """
FROM judged WHERE NOT late AND window_start + 65000 <= (SELECT max(event_ms) FROM counted)
GROUP BY ALL"""

ORDER_TOTALS_RESUME_SQL = f"""
WITH {sql.lenient_orders_cte()}, {sql.lateness_cte("counted")}
SELECT country, window_start, window_start + 60000 AS window_end, sum(amount) AS total_amount
{_KEPT_IN_CLOSED_WINDOWS}
"""


def order_totals_utc_only(
    spark: SparkSession, archive: str, output_dir: str | None = None
) -> DataFrame:
    """Compute exact totals, falling back to arrival time for timestamps that do not end in Z."""
    job = _run_job(
        ExactTotalsJob, Archive(spark, archive), UTC_ONLY, output_dir, runs=1
    )
    return job.closed_windows()


ORDER_TOTALS_UTC_ONLY_SQL = f"""
WITH {sql.lenient_orders_cte("timestamp_text LIKE '%Z'")}, {sql.lateness_cte("counted")}
SELECT country, window_start, window_start + 60000 AS window_end, sum(amount) AS total_amount,
       count(*) FILTER (fell_back) AS fallback_orders
{_KEPT_IN_CLOSED_WINDOWS}
"""


def drain_open_windows(
    spark: SparkSession, archive: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the last windows of the topic, which the main job never closes."""
    tables = Archive(spark, archive)
    folder = tables.output_folder(output_dir, "order_messages")
    topic = tables.path("order_messages")
    job = TotalsJob(
        spark, JobConfig(f"{folder}/state", folder=folder, orders_topic=topic)
    )
    drain(job)
    return job.published()


DRAIN_OPEN_WINDOWS_SQL = f"""
WITH {sql.lenient_orders_cte()}
SELECT country, window_start, window_start + 60000 AS window_end, sum(amount) AS total_amount
FROM counted WHERE window_start + 65000 > (SELECT max(event_ms) FROM counted) GROUP BY ALL
"""


def drain_stopped_job(
    spark: SparkSession, archive: str, output_dir: str | None = None
) -> DataFrame:
    """Run the main job to the end of the topic, then publish what is left in its saved state."""
    return drain(_run_job(TotalsJob, Archive(spark, archive), LENIENT, output_dir))


DRAIN_STOPPED_JOB_SQL = DRAIN_OPEN_WINDOWS_SQL


def stream_progress_report(
    spark: SparkSession, archive: str, output_dir: str | None = None
) -> DataFrame:
    """Run the exact totals job and report its progress and late orders per micro-batch."""
    return _run_job(
        ExactTotalsJob, Archive(spark, archive), LENIENT, output_dir
    ).progress_report()
