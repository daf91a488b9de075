"""Random command histories settled by Spark and by a sequential model of the gateway."""

from __future__ import annotations

import random
from decimal import Decimal

from tests.helpers import Scenario, callback, cancel, charge

TYPES = ["OPEN", "CLOSED", "INSTALLMENT"]


def sequential_model(commands):
    """Decide commands one at a time in seq order, as the gateway does."""
    exact, number, charges, claims, out = {}, {}, {}, {}, {}
    for cmd in sorted(commands, key=lambda c: c[1]):
        kind, seq = cmd[0], cmd[1]
        if kind == "charge":
            _, _, cid, total, siblings, ctype = cmd
            if cid in charges:
                continue
            charges[cid] = {"type": ctype, "total": total, "paid": Decimal(0), "status": "ACTIVE"}
            for bank, va in siblings:
                exact[(bank, va)] = cid
                number[va] = cid
        elif kind == "cancel":
            if cmd[2] in charges:
                charges[cmd[2]]["status"] = "CANCELLED"
        else:
            _, _, bank, va, ref, amount = cmd
            if amount <= 0:
                out[seq] = ("REJECTED_INVALID_REQUEST", None)
            elif (bank, ref) in claims:
                out[seq] = ("DUPLICATE", claims[(bank, ref)])
            else:
                cid = exact.get((bank, va)) or number.get(va)
                if cid is None:
                    out[seq] = ("REJECTED_INVALID_VA", None)
                    continue
                claims[(bank, ref)] = cid
                c = charges[cid]
                if c["status"] in ("PAID", "CANCELLED"):
                    out[seq] = ("REJECTED_CHARGE_CLOSED", cid)
                    continue
                c["paid"] += amount
                if c["type"] != "OPEN" and c["paid"] >= c["total"]:
                    c["status"] = "PAID"
                out[seq] = ("ACCEPTED", cid)
    return out


def random_history(rng: random.Random, h: int, seq0: int):
    ns = f"h{h}-"
    commands, seq = [], seq0
    for c in range(3):
        seq += rng.randint(1, 3)
        siblings = list({(ns + rng.choice("AB"), ns + str(rng.randint(1, 4))) for _ in range(rng.randint(1, 3))})
        commands.append(("charge", seq, f"{ns}charge-{c}", Decimal(rng.randint(10, 100)), siblings, rng.choice(TYPES)))
        for _ in range(rng.randint(2, 6)):
            seq += 1
            if rng.random() < 0.08:
                commands.append(("cancel", seq, f"{ns}charge-{rng.randint(0, c)}"))
                continue
            amount = Decimal(rng.choice([0, -5] + list(range(1, 61))))
            commands.append(("callback", seq, ns + rng.choice("ABX"), ns + str(rng.randint(1, 5)),
                             ns + f"r{rng.randint(0, 4)}", amount))
    return commands, seq


def test_random_histories_match_the_sequential_model(spark):
    rng = random.Random(20260310)
    commands, seq = [], 0
    for h in range(150):
        hist, seq = random_history(rng, h, seq + 10)
        commands += hist
    charges = [charge(c[1], c[2], c[3], c[4], c[5]) for c in commands if c[0] == "charge"]
    callbacks = [callback(c[1], c[2], c[3], c[4], float(c[5]) if c[5] != int(c[5]) else int(c[5]))
                 for c in commands if c[0] == "callback"]
    cancels = [cancel(c[1], c[2]) for c in commands if c[0] == "cancel"]
    s = Scenario(spark, charges, callbacks, cancels)
    got = {r.seq: (r.outcome, r.charge_id) for r in s.decisions.collect()}
    want = sequential_model(commands)
    assert len(got) == len(want)
    diffs = {k: (got[k], want[k]) for k in want if got[k] != want[k]}
    assert not diffs


def test_hot_charge_split_into_many_seq_slices(spark):
    """One charge takes a third of the callbacks; tiny slices force the two-level running sum."""
    rng = random.Random(7)
    charges = [charge(1, "hot", 5000, [("A", "1"), ("B", "2")], "INSTALLMENT"),
               charge(2, "open", 10 ** 6, [("A", "3")], "OPEN"), charge(3, "cold", 300, [("C", "4")])]
    commands = [("charge", 1, "hot", Decimal(5000), [("A", "1"), ("B", "2")], "INSTALLMENT"),
                ("charge", 2, "open", Decimal(10 ** 6), [("A", "3")], "OPEN"),
                ("charge", 3, "cold", Decimal(300), [("C", "4")], "CLOSED")]
    calls = []
    for seq in range(10, 610):
        bank, va = rng.choice([("A", "1"), ("B", "2"), ("A", "1"), ("A", "3"), ("C", "4"), ("X", "1"), ("A", "9")])
        amount = Decimal(rng.choice([0, 7, 15, 40, 90]))
        ref = f"r{rng.randint(0, 400)}"
        calls.append(callback(seq, bank, va, ref, int(amount)))
        commands.append(("callback", seq, bank, va, ref, amount))
    s = Scenario(spark, charges, calls)
    from ledgerflow.operators import settlement
    cols = ["seq", "outcome", "charge_id", "paid_after", "settles"]
    one = sorted(s.decisions.select(*cols).collect())
    many = settlement.settle_payments(s.callbacks, s.charges, s.versions, s.applied, slicing=(10, 9))
    assert sorted(many.select(*cols).collect()) == one
    want = sequential_model(commands)
    assert {r.seq: (r.outcome, r.charge_id) for r in one} == want
    hot = [r for r in one if r.charge_id == "hot" and r.outcome == "ACCEPTED"]
    assert len(hot) > 20 and sum(1 for r in one if r.settles and r.charge_id == "hot") == 1
