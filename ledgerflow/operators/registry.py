"""Virtual-account registry: versioned ownership on the seq axis, as-of resolution,
and the effect of cancellation commands.

A registration is valid strictly after its request's seq and until the next
registration of the same key, so any command can be resolved "as of" its own
seq with an equi-join plus an interval predicate.  Two key kinds exist: the exact
(bank_code, va_number) pair and the bare va_number, used as a fallback.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ledgerflow.functions.text import is_blank
from ledgerflow.operators.slices import seq_slicing, slice_of


def account_versions(charges: DataFrame) -> DataFrame:
    """Registered charges -> (kind, bank_code, va_number, charge_id, valid_from_seq, valid_to_seq).

    The last registration of a key wins; a key repeated inside one request gives
    one row.  Keys compare exactly (case and spaces significant).
    """
    usable = F.filter("sibling_vas", lambda x: ~is_blank(x["bank_code"]) & ~is_blank(x["va_number"]))
    exact = (charges
             .select("charge_id", "seq", F.explode(F.array_distinct(F.transform(
                 usable, lambda x: F.struct(x["bank_code"].alias("bank_code"),
                                            x["va_number"].alias("va_number"))))).alias("k"))
             .select(F.lit("exact").alias("kind"), F.col("k.bank_code").alias("bank_code"),
                     F.col("k.va_number").alias("va_number"), "charge_id", "seq"))
    number = (charges
              .select("charge_id", "seq",
                      F.explode(F.array_distinct(F.transform(usable, lambda x: x["va_number"])))
                      .alias("va_number"))
              .select(F.lit("number").alias("kind"), F.lit(None).cast("string").alias("bank_code"),
                      "va_number", "charge_id", "seq"))
    w = Window.partitionBy("kind", "bank_code", "va_number").orderBy("seq")
    return (exact.unionByName(number)
            .withColumn("valid_to_seq", F.lead("seq").over(w))
            .select("kind", "bank_code", "va_number", "charge_id",
                    F.col("seq").alias("valid_from_seq"), "valid_to_seq"))


def _valid_at(from_col: Column, to_col: Column, seq: Column) -> Column:
    return (from_col < seq) & (to_col.isNull() | (to_col > seq))


def resolve_accounts(rows: DataFrame, versions: DataFrame, only_when: Column | None = None,
                     slicing: tuple[int, int] | None = None) -> DataFrame:
    """Attach ``charge_id`` and ``match`` ('exact', 'number' or null) to each row as of its seq.

    Exact (bank_code, va_number) first, then the bare va_number. Rows failing ``only_when`` stay unmatched.

    Rows and registrations are merged in seq order and the last owner is carried forward, so a number that is
    registered and called many times costs their sum and not their product. One number may receive a large share
    of all rows: the merge runs per number and slice of seq (``slicing``: origin and width, see ``seq_slicing``),
    and each slice starts from the owners that the slices before it left.
    """
    origin, width = slicing or seq_slicing(rows)
    eligible = F.lit(True) if only_when is None else only_when
    calls = rows.select(F.when(eligible, F.col("bank_code")).alias("bank_code"), F.when(eligible, F.col("va_number")).alias("va_number"),
                        "seq", F.struct(*rows.columns).alias("row")).withColumn("slice", slice_of(f"greatest(seq, {origin})", origin, width))
    registrations = versions.select(
        "kind", "bank_code", "va_number", F.struct("valid_from_seq", "valid_to_seq", "charge_id").alias("version"),
        slice_of(f"greatest(valid_from_seq, {origin})", origin, width).alias("slice"))
    owners = registrations.unionByName(_owners_before(calls, registrations))
    events = calls.unionByName(owners.withColumn("seq", F.col("version.valid_from_seq")), allowMissingColumns=True)

    def owner(kind: str, *keys: str) -> Column:
        so_far = Window.partitionBy(*keys).orderBy("seq", F.col("row").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
        return F.last(F.when(F.col("kind") == kind, F.col("version")), ignorenulls=True).over(so_far)

    # By number first: the second window then reuses the partitioning of the first.
    merged = (events.withColumn("number", owner("number", "va_number", "slice"))
              .withColumn("exact", owner("exact", "va_number", "slice", "bank_code")).where("row is not null"))
    charge = {kind: F.when(_valid_at(F.col(f"{kind}.valid_from_seq"), F.col(f"{kind}.valid_to_seq"), F.col("seq")), F.col(f"{kind}.charge_id"))
              for kind in ("exact", "number")}
    match = F.when(charge["exact"].isNotNull(), "exact").when(charge["number"].isNotNull(), "number")
    return merged.select(*[F.col("row")[name].alias(name) for name in rows.columns if name not in ("charge_id", "match")],
                         match.alias("match"), F.coalesce(charge["exact"], charge["number"]).alias("charge_id"))


def _owners_before(calls: DataFrame, registrations: DataFrame) -> DataFrame:
    """For every account called in a slice, the last registration from the slices before it."""
    accounts = F.array(F.struct(F.lit("exact").alias("kind"), F.col("bank_code")),
                       F.struct(F.lit("number").alias("kind"), F.lit(None).cast("string").alias("bank_code")))
    called = (calls.where("va_number is not null").select("bank_code", "va_number", "slice").distinct()
              .select(F.explode(accounts).alias("account"), "va_number", "slice").select("account.*", "va_number", "slice", F.lit(True).alias("called")))
    keys = ["kind", "bank_code", "va_number"]
    last = (registrations.unionByName(called, allowMissingColumns=True).groupBy(*keys, "slice")
            .agg(F.max("version").alias("latest"), F.max("called").alias("called")))
    before = Window.partitionBy(*keys).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    return (last.withColumn("version", F.last("latest", ignorenulls=True).over(before))
            .where("called and version is not null").select(*keys, "version", "slice"))


def resolve_live_accounts(rows: DataFrame, versions: DataFrame, only_when: Column | None = None) -> DataFrame:
    """``resolve_accounts`` for a stream and its micro-batches, which cannot be merged in seq order.

    Two left equi-joins with an interval predicate: each row meets every version of its number.
    """
    exact = versions.filter(F.col("kind") == "exact").select(
        F.col("bank_code").alias("_eb"), F.col("va_number").alias("_ev"),
        F.col("charge_id").alias("_ec"), F.col("valid_from_seq").alias("_ef"),
        F.col("valid_to_seq").alias("_et"))
    number = versions.filter(F.col("kind") == "number").select(
        F.col("va_number").alias("_nv"), F.col("charge_id").alias("_nc"),
        F.col("valid_from_seq").alias("_nf"), F.col("valid_to_seq").alias("_nt"))
    seq = F.col("seq")
    eligible = F.lit(True) if only_when is None else only_when
    step1 = rows.join(exact, (F.col("bank_code") == F.col("_eb")) & (F.col("va_number") == F.col("_ev"))
                      & _valid_at(F.col("_ef"), F.col("_et"), seq) & eligible, "left")
    step2 = step1.join(number, (F.col("va_number") == F.col("_nv"))
                       & _valid_at(F.col("_nf"), F.col("_nt"), seq) & eligible & F.col("_ec").isNull(), "left")
    return (step2
            .withColumn("match", F.when(F.col("_ec").isNotNull(), F.lit("exact"))
                        .when(F.col("_nc").isNotNull(), F.lit("number")))
            .withColumn("charge_id", F.coalesce("_ec", "_nc"))
            .drop("_eb", "_ev", "_ec", "_ef", "_et", "_nv", "_nc", "_nf", "_nt"))


def cancellation_effects(cancellations: DataFrame, charges: DataFrame) -> DataFrame:
    """One row per cancellation seq: effect APPLIED, REPEATED or UNKNOWN_CHARGE.

    A cancellation is known when the charge was registered at a lower seq; the
    lowest known one applies whatever the charge's status.
    """
    # Copies of one delivery are identical rows; distinct charges cancelled by one
    # batch command at a shared seq stay separate.
    cancels = cancellations.select("seq", "received_at", "charge_id", "reason").distinct()
    reg = charges.select("charge_id", F.col("seq").alias("_reg_seq"))
    known = cancels.join(reg, "charge_id", "left").withColumn(
        "_known", F.coalesce(F.col("_reg_seq") < F.col("seq"), F.lit(False)))
    applied = (known.filter("_known").groupBy("charge_id")
               .agg(F.min("seq").alias("_applied_seq")))
    return (known.join(applied, "charge_id", "left")
            .withColumn("effect", F.when(~F.col("_known"), F.lit("UNKNOWN_CHARGE"))
                        .when(F.col("seq") == F.col("_applied_seq"), F.lit("APPLIED"))
                        .otherwise(F.lit("REPEATED")))
            .select("seq", "received_at", "charge_id", "reason", "effect"))


def applied_cancellations(effects: DataFrame) -> DataFrame:
    """charge_id -> cancelled_seq of its applied cancellation."""
    return effects.filter(F.col("effect") == "APPLIED").select(
        "charge_id", F.col("seq").alias("cancelled_seq"), F.col("received_at").alias("cancelled_at"))
