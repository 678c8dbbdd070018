"""Flush the remaining open windows of a permanently stopped stream."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ordertide.operators.screen import accepted, validate_orders
from ordertide.operators.totals import split_closed_and_open_totals
from ordertide.streaming.totals_job import TotalsJob


def _compute_open_totals(job: TotalsJob) -> DataFrame:
    if job.has_state():
        job.run_once()
        return job.open_totals()
    # Orders in an open window cannot be late, so a batch aggregation matches the streaming state.
    orders = accepted(validate_orders(job.orders.read(job.spark), job.config.rules))
    _, open_totals = split_closed_and_open_totals(
        orders, windowing=job.config.windowing
    )
    return open_totals


def drain(job: TotalsJob) -> DataFrame:
    """Publish the windows still open at the end of the topic and return all drained windows.

    A window closes only when a later order advances the watermark, so a stream never emits its
    final windows. The stopped job processes its backlog, and the open windows are read from its
    state. The full topic is scanned only if the job has no state. Windows are recorded before they
    are published: a retry sends only unsent output, and the job can't be restarted from this state.
    """
    if not job.drained.commits.labels():
        job.drained.append(_compute_open_totals(job))
    for label in job.drained.commits.labels():
        job.publish(job.drained.read([label]), f"drain-{label}")
    return job.drained.read()
