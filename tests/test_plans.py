"""Plan checks: batch jobs stay in the JVM and never window over a single partition."""

import re

import pytest

from fleetbar.plans import  ingest


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_capture_scan_reads_only_needed_columns(spark, data_dir):
    plan = physical_plan(ingest.link_status(spark, f"{data_dir}/sf0.001"))
    assert "received_at" not in plan.split("ReadSchema:")[1].split("\n")[0]
    assert "PushedFilters: [IsNotNull(probe), EqualTo(probe,vpn)]" in plan
