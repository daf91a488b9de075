"""Settlement: give every payment callback an outcome and derive charge and account state.

The gateway decides callbacks one at a time in ``seq`` order.  The fold has a
closed form, so the batch form needs no user code:

1. Invalid requests are ``REJECTED_INVALID_REQUEST`` and touch nothing.
2. Among valid rows, the lowest seq that resolves to a charge claims its
   (bank_code, bank_reference) key.  Later rows of the key are ``DUPLICATE``;
   earlier or unclaimed rows are ``REJECTED_INVALID_VA``.
3. For claims of one charge in seq order, ``prior`` is the sum of earlier claims.
   A claim is ``ACCEPTED`` when it precedes the charge's applied cancellation and
   the type is exactly 'OPEN', or it is the first claim, or prior < total;
   otherwise ``REJECTED_CHARGE_CLOSED``.  Amounts are positive, so accepted claims
   form a prefix and counting rejected claims in ``prior`` changes no outcome.
4. An accepted claim settles a non-'OPEN' charge when prior + amount >= total.

Step 2 is an aggregate per key joined back (AQE splits hot keys of the join).
Step 3 is a running sum per charge computed in two levels so that a hot charge
never lands in one task: sums per (charge, seq slice) are prefix-summed per
charge, then each (charge, slice) partition adds its own running sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ledgerflow.functions.ids import stable_uuid
from ledgerflow.functions.money import MONEY, WIDE_MONEY
from ledgerflow.operators.quantiles import exact_quantiles
from ledgerflow.operators.registry import resolve_accounts
from ledgerflow.operators.slices import DEFAULT_ROWS_PER_SLICE, seq_slicing, slice_of
from ledgerflow.session import cut_lineage

ACCEPTED = "ACCEPTED"
DUPLICATE = "DUPLICATE"
REJECTED_INVALID_VA = "REJECTED_INVALID_VA"
REJECTED_CHARGE_CLOSED = "REJECTED_CHARGE_CLOSED"
REJECTED_INVALID_REQUEST = "REJECTED_INVALID_REQUEST"

DECISION_COLUMNS = [
    "seq", "received_at", "bank_code", "va_number", "bank_reference", "amount",
    "payment_timestamp", "outcome", "charge_id", "paid_after", "settles", "match", "claim_seq",
    "event_id",
]


def label_claims(resolved: DataFrame, prior_claims: DataFrame | None = None,
                 only_when=None) -> DataFrame:
    """Add claim_seq / claim_charge_id per (bank_code, bank_reference) and the row's role.

    role: 'claim' (the key's first resolved row), 'duplicate' (later rows) or
    'unresolved' (earlier rows, or a key never claimed).  ``prior_claims``
    (bank_code, bank_reference, claim_seq, claim_charge_id) are keys claimed
    before these rows arrived: every row of such a key is a duplicate.
    """
    eligible = F.lit(True) if only_when is None else only_when
    claims = (resolved.filter(F.col("charge_id").isNotNull() & eligible)
              .groupBy("bank_code", "bank_reference")
              .agg(F.min(F.struct(F.col("seq"), F.col("charge_id"))).alias("_c"))
              .withColumnRenamed("bank_code", "_kb").withColumnRenamed("bank_reference", "_kr"))
    key_match = ((F.col("bank_code") == F.col("_kb")) & (F.col("bank_reference") == F.col("_kr")) & eligible)
    labelled = (resolved.join(claims, key_match, "left").drop("_kb", "_kr")
                .withColumn("claim_seq", F.col("_c.seq"))
                .withColumn("claim_charge_id", F.col("_c.charge_id"))
                .drop("_c"))
    role = (F.when(F.col("seq") == F.col("claim_seq"), F.lit("claim"))
            .when(F.col("seq") > F.col("claim_seq"), F.lit("duplicate"))
            .otherwise(F.lit("unresolved")))
    if prior_claims is not None:
        prior = prior_claims.select(F.col("bank_code").alias("_pb"), F.col("bank_reference").alias("_pr"),
                                    F.col("claim_seq").alias("_pseq"), F.col("claim_charge_id").alias("_pcharge"))
        prior_match = ((F.col("bank_code") == F.col("_pb")) & (F.col("bank_reference") == F.col("_pr")) & eligible)
        labelled = (labelled.join(prior, prior_match, "left").drop("_pb", "_pr")
                    .withColumn("claim_seq", F.coalesce("_pseq", "claim_seq"))
                    .withColumn("claim_charge_id", F.coalesce("_pcharge", "claim_charge_id")))
        role = F.when(F.col("_pseq").isNotNull(), F.lit("duplicate")).otherwise(role)
        return labelled.withColumn("role", role).drop("_pseq", "_pcharge")
    return labelled.withColumn("role", role)


def charge_terms(charges: DataFrame, applied_cancels: DataFrame) -> DataFrame:
    """charge_id, charge_type, total_amount, cancelled_seq."""
    return (charges.select("charge_id", "charge_type", "total_amount")
            .join(applied_cancels.select("charge_id", "cancelled_seq"), "charge_id", "left"))


def decide(labelled: DataFrame, terms: DataFrame, origin: int, width: int,
           carried: DataFrame | None = None) -> DataFrame:
    """Outcome, charge_id, paid_after and settles for every labelled row, in one pass."""
    return with_outcomes(with_earlier_claims(labelled, terms, origin, width, carried))


def with_earlier_claims(labelled: DataFrame, terms: DataFrame, origin: int, width: int,
                        carried: DataFrame | None = None) -> DataFrame:
    """Add a charge's terms, the sum of its earlier claims (``prior``) and whether there were none (``first``).

    Claim rows run the two-level running sum per charge, and rows of role 'inquiry' read it; other rows ride
    through the same stages without contributing.  Every window partition is one
    (charge, seq slice), so none outgrows a slice, null keys included.
    """
    is_claim = F.col("role") == "claim"
    keyed = (labelled.withColumn("_ckey", F.when(F.col("role").isin("claim", "inquiry"), F.col("charge_id")))
             .withColumn("_slice", slice_of("seq", origin, width)))
    slice_sums = (keyed.filter(F.col("_ckey").isNotNull()).groupBy("_ckey", "_slice")
                  .agg(F.sum(F.when(is_claim, F.col("amount"))).alias("_slice_sum")))
    by_slice = Window.partitionBy("_ckey").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    if carried is not None:
        terms = terms.join(carried.select("charge_id", F.col("claimed_sum").alias("_carried_sum"),
                                          F.col("claims").alias("_carried_n")), "charge_id", "left")
    else:
        terms = (terms.withColumn("_carried_sum", F.lit(None).cast(WIDE_MONEY))
                 .withColumn("_carried_n", F.lit(None).cast("long")))
    prefix = (slice_sums.withColumn("_before", F.sum("_slice_sum").over(by_slice)).drop("_slice_sum")
              .join(terms.withColumnRenamed("charge_id", "_ckey"), "_ckey", "inner"))
    in_slice = Window.partitionBy("_ckey", "_slice").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    ranked = (keyed.join(prefix, ["_ckey", "_slice"], "left")
              .withColumn("_within", F.sum(F.when(is_claim, F.col("amount"))).over(in_slice)))
    first = ((F.coalesce(F.col("_carried_n"), F.lit(0)) == 0) & F.col("_before").isNull()
             & F.col("_within").isNull())
    prior = (F.coalesce(F.col("_carried_sum"), F.lit(0)) + F.coalesce(F.col("_before"), F.lit(0))
             + F.coalesce(F.col("_within"), F.lit(0))).cast(WIDE_MONEY)
    return ranked.withColumn("prior", prior).withColumn("first", first)


def with_outcomes(claims: DataFrame) -> DataFrame:
    """Decide rows that ``with_earlier_claims`` has prepared."""
    is_claim, prior, first = F.col("role") == "claim", F.col("prior"), F.col("first")
    is_open = F.coalesce(F.col("charge_type") == "OPEN", F.lit(False))
    before_cancel = F.col("cancelled_seq").isNull() | (F.col("seq") < F.col("cancelled_seq"))
    accepted = is_claim & before_cancel & (is_open | first | (prior < F.col("total_amount")))
    after = (prior + F.col("amount")).cast(WIDE_MONEY)
    role = F.col("role")
    outcome = (F.when(role == "invalid", F.lit(REJECTED_INVALID_REQUEST))
               .when(role == "duplicate", F.lit(DUPLICATE))
               .when(role == "unresolved", F.lit(REJECTED_INVALID_VA))
               .when(F.col("_accepted"), F.lit(ACCEPTED))
               .otherwise(F.lit(REJECTED_CHARGE_CLOSED)))
    charge = (F.when(is_claim, F.col("charge_id"))
              .when(role == "duplicate", F.col("claim_charge_id")))
    event_id = F.when(is_claim | (role == "duplicate"),
                      stable_uuid(F.lit("payment"), F.col("bank_code"), F.col("bank_reference"),
                                  F.col("claim_seq")))
    return (claims.withColumn("_accepted", accepted)
            .withColumn("outcome", outcome)
            .withColumn("paid_after", F.when(F.col("_accepted"), after.cast(MONEY)))
            .withColumn("settles", F.coalesce(F.col("_accepted") & ~is_open & (after >= F.col("total_amount")),
                                              F.lit(False)))
            .withColumn("charge_id", charge)
            .withColumn("match", F.when(role.isin("claim", "duplicate", "unresolved"), F.col("match")))
            .withColumn("claim_seq", F.when(is_claim | (role == "duplicate"), F.col("claim_seq")))
            .withColumn("event_id", event_id))


def settle_payments(callbacks: DataFrame, charges: DataFrame, versions: DataFrame,
                    applied_cancels: DataFrame, slicing: tuple[int, int] | None = None,
                    rows_per_slice: int = DEFAULT_ROWS_PER_SLICE,
                    prior_claims: DataFrame | None = None, carried: DataFrame | None = None,
                    checkpoint: bool = True) -> DataFrame:
    """Decide every normalized callback.

    callbacks: seq, received_at, bank_code, va_number, bank_reference, amount,
    payment_timestamp, invalid (extra columns are carried through).
    ``prior_claims`` and ``carried`` continue from earlier decisions (see
    ``label_claims`` and ``decide``); a stream passes its state here.
    Returns DECISION_COLUMNS plus any extra callback columns.

    Shuffles: the merge with the registry on (number, slice), one
    aggregate and join on (bank_code, bank_reference), one small aggregate per
    (charge, slice) and one join on (charge, slice) whose partitioning the final
    window reuses.  The resolved and the labelled rows each feed two branches, so
    both are checkpointed once instead of being recomputed per branch (callers
    whose input is already small and persisted, like a micro-batch, may skip it).
    """
    if slicing is None:
        slicing = seq_slicing(callbacks, rows_per_slice)
    origin, width = slicing
    keep = cut_lineage if checkpoint else (lambda df: df)
    resolved = keep(resolve_accounts(callbacks, versions, only_when=~F.col("invalid"), slicing=slicing))
    labelled = label_claims(resolved, prior_claims, only_when=~F.col("invalid"))
    labelled = keep(labelled.withColumn("role", F.when(F.col("invalid"), F.lit("invalid")).otherwise(F.col("role"))))
    decided = decide(labelled, charge_terms(charges, applied_cancels), origin, width, carried)
    extra = [c for c in callbacks.columns if c not in DECISION_COLUMNS and c != "invalid"]
    return decided.select(*DECISION_COLUMNS, *extra)


def settlement_view(decisions: DataFrame) -> DataFrame:
    """The published decision columns."""
    return decisions.select("seq", "bank_code", "va_number", "bank_reference", "amount", "outcome",
                            "charge_id", "paid_after", "settles")


def charge_state(charges: DataFrame, decisions: DataFrame, applied_cancels: DataFrame) -> DataFrame:
    """Balance and status per registered charge: CANCELLED, else PAID, else ACTIVE."""
    paid = (decisions.filter(F.col("charge_id").isNotNull())
            .groupBy("charge_id")
            .agg(F.sum(F.when(F.col("outcome") == ACCEPTED, F.col("amount"))).alias("_paid"),
                 F.min(F.when(F.col("settles"), F.col("seq"))).alias("settled_seq")))
    return (charges.select("charge_id", "client_id", "charge_type", "total_amount", "description")
            .join(paid, "charge_id", "left")
            .join(applied_cancels.select("charge_id", "cancelled_seq"), "charge_id", "left")
            .withColumn("paid_amount", F.coalesce(F.col("_paid"), F.lit(0)).cast(MONEY))
            .withColumn("status", F.when(F.col("cancelled_seq").isNotNull(), F.lit("CANCELLED"))
                        .when(F.col("settled_seq").isNotNull(), F.lit("PAID"))
                        .otherwise(F.lit("ACTIVE")))
            .select("charge_id", "client_id", "charge_type", "total_amount", "description",
                    "paid_amount", "settled_seq", "cancelled_seq", "status"))


def settling_decisions(decisions: DataFrame) -> DataFrame:
    """The one settling decision per charge: charge_id, settled_seq, the key it came through."""
    return decisions.filter(F.col("settles")).select(
        "charge_id", F.col("seq").alias("settled_seq"), F.col("match").alias("settle_match"),
        F.col("bank_code").alias("settle_bank"), F.col("va_number").alias("settle_va"))


def account_state(versions: DataFrame, decisions: DataFrame) -> DataFrame:
    """Live status of each exact (bank_code, va_number) key after sibling retirement.

    PAID when its charge settled through this exact key, CANCELLED when the charge
    settled through another key or the bare-number fallback, else ACTIVE.
    """
    latest = versions.filter((F.col("kind") == "exact") & F.col("valid_to_seq").isNull())
    settled = settling_decisions(decisions)
    through_here = ((F.col("settle_match") == "exact") & (F.col("settle_bank") == F.col("bank_code"))
                    & (F.col("settle_va") == F.col("va_number")))
    return (latest.join(settled, "charge_id", "left")
            .withColumn("status", F.when(F.col("settled_seq").isNull(), F.lit("ACTIVE"))
                        .when(through_here, F.lit("PAID")).otherwise(F.lit("CANCELLED")))
            .select("bank_code", "va_number", "charge_id", "status"))


def double_settlements(decisions: DataFrame, charges: DataFrame, applied_cancels: DataFrame) -> DataFrame:
    """Refund worklist: claims rejected because the charge was already PAID or CANCELLED."""
    return (decisions.filter(F.col("outcome") == REJECTED_CHARGE_CLOSED)
            .join(charges.select("charge_id", "client_id"), "charge_id", "left")
            .join(applied_cancels.select("charge_id", "cancelled_seq"), "charge_id", "left")
            .withColumn("closed_as", F.when(F.col("cancelled_seq") < F.col("seq"), F.lit("CANCELLED"))
                        .otherwise(F.lit("PAID")))
            .select("seq", "charge_id", "client_id", "bank_code", "va_number", "bank_reference",
                    "amount", F.col("bank_code").alias("existing_bank_code"), "closed_as"))


def idempotency_claims(decisions: DataFrame) -> DataFrame:
    """One row per claimed (bank_code, bank_reference): the claim, its retries and earlier misses."""
    claimed = F.col("outcome").isin(ACCEPTED, REJECTED_CHARGE_CLOSED)
    return (decisions.filter(F.col("outcome") != REJECTED_INVALID_REQUEST)
            .groupBy("bank_code", "bank_reference")
            .agg(F.min(F.when(claimed, F.struct("seq", "charge_id", "outcome"))).alias("_c"),
                 F.count_if(F.col("outcome") == DUPLICATE).alias("duplicates"),
                 F.count_if(F.col("outcome") == REJECTED_INVALID_VA).alias("earlier_rejections"))
            .filter(F.col("_c").isNotNull())
            .select("bank_code", "bank_reference", F.col("_c.seq").alias("claim_seq"),
                    F.col("_c.charge_id").alias("charge_id"), F.col("_c.outcome").alias("claim_outcome"),
                    "duplicates", "earlier_rejections"))


def collection_by_client_type(charges: DataFrame, decisions: DataFrame,
                              state: DataFrame | None = None) -> DataFrame:
    """Per (client_id, charge_type) of registered charges: collected and refund-due amounts.

    Decisions are pre-aggregated per charge before the join so the hot charge
    contributes one row, then rolled up per group.
    """
    per_charge = (decisions.filter(F.col("charge_id").isNotNull())
                  .groupBy("charge_id")
                  .agg(F.count_if(F.col("outcome") == ACCEPTED).alias("accepted_count"),
                       F.sum(F.when(F.col("outcome") == ACCEPTED, F.col("amount"))).alias("collected"),
                       F.count_if(F.col("outcome") == REJECTED_CHARGE_CLOSED).alias("refund_count"),
                       F.sum(F.when(F.col("outcome") == REJECTED_CHARGE_CLOSED, F.col("amount")))
                       .alias("refund_amount")))
    base = charges.select("charge_id", "client_id", "charge_type")
    if state is not None:
        base = base.join(state.select("charge_id", "status"), "charge_id", "left")
    joined = base.join(per_charge, "charge_id", "left")
    aggs = [F.count(F.lit(1)).alias("charges")]
    if state is not None:
        aggs.append(F.count_if(F.col("status") == "PAID").alias("paid_charges"))
    aggs += [F.coalesce(F.sum("accepted_count"), F.lit(0)).cast("long").alias("accepted_count"),
             F.coalesce(F.sum("collected"), F.lit(0)).cast(MONEY).alias("collected"),
             F.coalesce(F.sum("refund_count"), F.lit(0)).cast("long").alias("refund_count"),
             F.coalesce(F.sum("refund_amount"), F.lit(0)).cast(MONEY).alias("refund_amount")]
    return joined.groupBy("client_id", "charge_type").agg(*aggs)


def daily_outcome_counts(decisions: DataFrame, zone: str = "+07:00") -> DataFrame:
    """Decisions per (bank_code, local received date, outcome) with amount sums."""
    local_date = F.to_date(F.from_utc_timestamp(F.col("received_at"), zone))
    return (decisions.groupBy("bank_code", local_date.alias("local_date"), "outcome")
            .agg(F.count(F.lit(1)).alias("callbacks"),
                 F.coalesce(F.sum("amount"), F.lit(0)).cast(WIDE_MONEY).alias("amount")))


def callback_delays(callbacks: DataFrame, zone: str = "+07:00", late_after_seconds: int = 86400) -> DataFrame:
    """How late valid callbacks arrive after the payment, per bank and local payment date.

    delay = received_at - payment_timestamp in seconds (microsecond precision); exact
    p50 and p95, the maximum, and how many arrive more than ``late_after_seconds`` late.
    """
    valid = callbacks.filter(~F.col("invalid"))
    delay = (F.unix_micros("received_at") - F.unix_micros("payment_timestamp")) / F.lit(1_000_000.0)
    local_date = F.to_date(F.from_utc_timestamp(F.col("payment_timestamp"), zone))
    delayed = valid.select("bank_code", local_date.alias("local_date"), delay.alias("_delay"))
    keys = ["bank_code", "local_date"]
    quantiles = exact_quantiles(delayed, keys, "_delay", [0.5, 0.95]).withColumnRenamed("quantiles", "_q")
    return (delayed.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("callbacks"),
                 F.max("_delay").alias("max_delay_s"),
                 F.count_if(F.col("_delay") > late_after_seconds).alias("late_callbacks"))
            .join(quantiles, keys, "left")
            .select("bank_code", "local_date", "callbacks", F.col("_q")[0].alias("p50_delay_s"),
                    F.col("_q")[1].alias("p95_delay_s"), "max_delay_s", "late_callbacks"))
