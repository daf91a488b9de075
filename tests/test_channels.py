"""End-to-end checks of the channel jobs on generated tables."""

from __future__ import annotations

import json
import os

import pytest
from ledgerflow.plans import settlement_jobs


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_point_in_time_state_is_a_prefix(spark, folder):
    now = {r.charge_id: r for r in settlement_jobs.charge_state(spark, folder).collect()}
    then = settlement_jobs.charge_state_as_of(spark, folder).collect()
    assert 0 < len(then) < len(now)
    for r in then:
        assert r.paid_amount <= now[r.charge_id].paid_amount
        if r.settled_seq is not None:
            assert now[r.charge_id].settled_seq == r.settled_seq
