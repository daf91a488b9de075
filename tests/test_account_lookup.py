"""Owners of account numbers as of a command: reused numbers, slices of seq, and the size of the merge."""

from __future__ import annotations

import random

import pytest

from pyspark.sql import functions as F

from ledgerflow.operators import registry

CALLS = "seq long, bank_code string, va_number string, invalid boolean, charge_id string"
VERSIONS = "kind string, bank_code string, va_number string, charge_id string, valid_from_seq long, valid_to_seq long"


def owners(spark, registrations):
    """Versions from (seq, bank_code, va_number, charge_id) rows."""
    rows = []
    for kind in ("exact", "number"):
        last = {}
        for seq, bank, number, charge in sorted(registrations, reverse=True):
            key = (bank if kind == "exact" else None, number)
            rows.append((kind, *key, charge, seq, last.get(key)))
            last[key] = seq
    return spark.createDataFrame(rows, VERSIONS)


def expected(call, registrations):
    seq, bank, number, invalid, _ = call
    before = [] if invalid else sorted(r for r in registrations if r[0] < seq and r[2] == number)
    exact = [r[3] for r in before if r[1] == bank]
    return (exact[-1], "exact") if exact else (before[-1][3], "number") if before else (None, None)


@pytest.mark.parametrize("slicing", [None, (40, 7), (1, 1000)])
def test_lookup_equals_search_through_all_registrations(spark, slicing):
    rng = random.Random(5)
    seqs = rng.sample(range(1, 900), 700)
    registrations = [(seq, rng.choice("AB"), rng.choice("1234"), f"charge-{seq}") for seq in seqs[:200]]
    calls = [(seq, rng.choice(["A", "B", "C", None]), rng.choice(["1", "1", "1", "2", "3", "9", None]), rng.random() < 0.1, "replaced")
             for seq in seqs[200:]]
    calls += calls[:3]  # repeated rows stay repeated
    got = registry.resolve_accounts(spark.createDataFrame(calls, CALLS), owners(spark, registrations), ~F.col("invalid"), slicing)
    assert sorted((r.seq, r.charge_id, r.match) for r in got.collect()) == sorted((c[0], *expected(c, registrations)) for c in calls)


def test_owner_from_before_the_first_command_is_carried_over_slices(spark):
    versions = spark.createDataFrame([("number", None, "1", "old", -2**63, None)], VERSIONS)
    calls = spark.createDataFrame([(seq, "A", "1", False, None) for seq in (3, 50, 5000)], CALLS)
    assert [r.charge_id for r in registry.resolve_accounts(calls, versions, slicing=(3, 10)).collect()] == ["old"] * 3


def test_empty_inputs(spark):
    none, call = spark.createDataFrame([], CALLS), spark.createDataFrame([(1, "A", "1", False, None)], CALLS)
    assert registry.resolve_accounts(none, owners(spark, [(1, "A", "1", "c")])).count() == 0
    assert [(r.charge_id, r.match) for r in registry.resolve_accounts(call, spark.createDataFrame([], VERSIONS)).collect()] == [(None, None)]


def test_reused_number_costs_the_sum_of_its_registrations_and_calls(spark):
    """20,000 registrations and 20,000 calls of one number: a join would compare 400 million pairs."""
    versions = spark.range(20_000).selectExpr("'number' AS kind", "CAST(NULL AS STRING) AS bank_code", "'1' AS va_number",
                                              "CAST(id AS STRING) AS charge_id", "2 * id AS valid_from_seq", "2 * id + 2 AS valid_to_seq")
    calls = spark.range(20_000).selectExpr("2 * id + 1 AS seq", "'A' AS bank_code", "'1' AS va_number")
    found = registry.resolve_accounts(calls, versions, slicing=(0, 5_000))
    assert found.where("charge_id = CAST((seq - 1) / 2 AS LONG)").count() == 20_000
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()
