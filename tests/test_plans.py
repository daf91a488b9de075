"""Plan shape: no Python UDFs, cartesian products or nested-loop joins in batch operators;
column pruning reaches the scan."""

from __future__ import annotations

import os

from ledgerflow.operators import settlement
from ledgerflow.plans import projection_jobs, settlement_jobs
from ledgerflow.plans.gateway import Gateway

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_settlement_plan_is_jvm_only(spark, data_dir):
    g = Gateway(spark, os.path.join(data_dir, "sf0.001"))
    plans = [_plan(g.decisions()), _plan(settlement.account_state(g.versions(), g.decisions())),
             _plan(g.state())]
    for plan in plans:
        assert not any(word in plan for word in FORBIDDEN)


def test_projection_plan_is_jvm_only(spark, data_dir):
    path = os.path.join(data_dir, "sf0.001")
    for df in (projection_jobs.outstanding_by_client(spark, path), projection_jobs.late_flag_delays(spark, path)):
        plan = _plan(df)
        assert not any(word in plan for word in FORBIDDEN)


def test_scan_reads_only_needed_columns(spark, data_dir):
    df = settlement_jobs.normalize_inquiries(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(df)
    assert "ReadSchema: struct<seq:bigint,received_at:timestamp,body:string>" in plan
