"""Scalability checks on the physical plans of report queries."""

import pytest

from rowyard.analysis.sketches import approx_distinct_publishers
from rowyard.analysis.volume import detect_volume_anomalies, forecast_key_volume
from rowyard.audits.inbound import find_late_messages
from rowyard.audits.keyed import sample_rows_per_destination
from rowyard.cli.observe import REPORTS
from rowyard.session import temporary_settings
from tests.support import LARGE_DATA_CONF, get_physical_plan

UNSCALABLE_PLAN_PATTERNS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "SinglePartition",
    "EvalPython",
)


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_cross_joins_single_partitions_and_python_udfs(
    spark, awkward_dir, name
):
    with temporary_settings(spark, LARGE_DATA_CONF):
        plan = get_physical_plan(REPORTS[name](spark, awkward_dir))
    assert not [operator for operator in UNSCALABLE_PLAN_PATTERNS if operator in plan]


@pytest.mark.parametrize(
    "report",
    [
        approx_distinct_publishers,
        detect_volume_anomalies,
        find_late_messages,
        forecast_key_volume,
    ],
)
def test_traffic_reports_prune_payload_column(spark, awkward_dir, report):
    assert "payload#" not in get_physical_plan(report(spark, awkward_dir))


def test_sampling_applies_partial_limit_before_shuffle(spark, awkward_dir):
    plan = get_physical_plan(sample_rows_per_destination(spark, awkward_dir))
    assert plan.count("row_number(), 100, Partial") == 2
