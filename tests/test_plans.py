"""Tests for all plans: reference SQL parity on generated and edge-case data, and empty input."""

import inspect
import re
from pathlib import Path

import pytest

from ordertide.operators.lookup import BROADCAST_LIMIT_KEY
from ordertide.operators.replay import EmptyReplayError
from ordertide.plans.catalog import PLANS
from tests.compare import assert_matches_sql

STATEMENTS = {
    name: statement
    for name, plan in PLANS.items()
    if (statement := getattr(inspect.getmodule(plan), f"{name.upper()}_SQL", None))
}
REPLAYS = ("replay_schedule", "replay_order_files", "replay_to_totals")


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("archive", ["sample_archive", "awkward_archive"])
def test_plan_matches_reference_sql(spark, request, archive, name):
    archive_dir = request.getfixturevalue(archive)
    assert_matches_sql(PLANS[name](spark, archive_dir), STATEMENTS[name], archive_dir)


@pytest.mark.parametrize(
    "name",
    [
        "late_loss_by_day",
        "partition_watermark_lateness",
        "replay_to_totals",
        "nation_daily_totals",
    ],
)
def test_plan_matches_reference_sql_without_broadcast(
    spark, configure, awkward_archive, name
):
    configure(BROADCAST_LIMIT_KEY, -1)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    assert_matches_sql(
        PLANS[name](spark, awkward_archive), STATEMENTS[name], awkward_archive
    )


@pytest.mark.parametrize(
    "name",
    ["decode_orders", "decode_aggregates", "load_order_lines", "payload_field_profile"]
    + ["daily_totals_decimal", "topic_offset_audit"],
)
def test_plan_matches_reference_sql_without_ansi_mode(
    spark, configure, awkward_archive, name
):
    configure("spark.sql.ansi.enabled", "false")
    assert_matches_sql(
        PLANS[name](spark, awkward_archive), STATEMENTS[name], awkward_archive
    )


def test_every_plan_is_documented():
    guide = (Path(__file__).parents[1] / "docs" / "plans.md").read_text()
    assert sorted(re.findall(r"^\| `(\w+)` \|", guide, re.MULTILINE)) == sorted(PLANS)


@pytest.mark.parametrize("name", [name for name in PLANS if name not in REPLAYS])
def test_plan_handles_empty_tables(spark, empty_archive, name):
    rows = PLANS[name](spark, empty_archive).collect()
    if name == "watermark_delay_sweep":
        assert [row.late_orders for row in rows] == [0] * 21
    elif name == "stream_progress_report":
        assert not any(row.messages_read or row.backlog for row in rows)
    else:
        assert rows == []


@pytest.mark.parametrize("name", REPLAYS)
def test_replay_raises_on_empty_tables(spark, empty_archive, name):
    with pytest.raises(EmptyReplayError):
        PLANS[name](spark, empty_archive)
