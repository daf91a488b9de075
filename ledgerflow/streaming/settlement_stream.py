"""Streaming settlement: decide callbacks and answer inquiries as commands arrive, in seq order.

What the gateway has to remember lives in Spark's own streaming state, as two aggregates that never expire:
the first resolved callback of every bank reference, and the sum and number of claims of every charge. After
a micro-batch each aggregate hands out just the keys that occurred in it. These meet the rows of the batch,
which are then decided by the rules of the batch job. The cost of a batch does not grow with history.

Two queries follow each other, with a table between them: ``claims`` labels commands, ``decisions`` decides
them. A batch's rows are those above the highest seq of the batch before it, which also drops copies of
earlier deliveries. Its output folder bears the batch's id, so a repeated attempt replaces its own files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from ledgerflow import schemas
from ledgerflow.functions.money import MONEY
from ledgerflow.operators import ingest, inquiry, registry, settlement
from ledgerflow.operators.slices import seq_slicing
from ledgerflow.sinks.tables import read_output, write_and_read
from ledgerflow.streaming.replay import run_to_end

#: Raw command rows of a mixed stream: kind is 'callback' or 'inquiry'.
COMMAND_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("received_at", T.TimestampType()),
    T.StructField("kind", T.StringType()), T.StructField("body", T.StringType())])
#: Commands with their account and role, and the callback that claimed their bank reference.
CLAIMS_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("received_at", T.TimestampType()),
    T.StructField("kind", T.StringType()), T.StructField("bank_code", T.StringType()), T.StructField("va_number", T.StringType()),
    T.StructField("bank_reference", T.StringType()), T.StructField("amount", MONEY), T.StructField("payment_timestamp", T.TimestampType()),
    T.StructField("invalid", T.BooleanType()), T.StructField("charge_id", T.StringType()), T.StructField("match", T.StringType()),
    T.StructField("claim_seq", T.LongType()), T.StructField("claim_charge_id", T.StringType()), T.StructField("role", T.StringType())])
DECISIONS_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("received_at", T.TimestampType()),
    T.StructField("bank_code", T.StringType()), T.StructField("va_number", T.StringType()),
    T.StructField("bank_reference", T.StringType()), T.StructField("amount", MONEY),
    T.StructField("payment_timestamp", T.TimestampType()), T.StructField("outcome", T.StringType()),
    T.StructField("charge_id", T.StringType()), T.StructField("paid_after", MONEY),
    T.StructField("settles", T.BooleanType()), T.StructField("match", T.StringType()),
    T.StructField("claim_seq", T.LongType()), T.StructField("event_id", T.StringType())])
ANSWERS_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("bank_code", T.StringType()),
    T.StructField("va_number", T.StringType()), T.StructField("status", T.StringType()),
    T.StructField("charge_id", T.StringType()), T.StructField("description", T.StringType()),
    T.StructField("amount", MONEY)])

#: Keeps state on disk, so that it may outgrow an executor's memory.
STATE_STORE = ("spark.sql.streaming.stateStore.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


class SettlementStream:
    """The queries of one stream, its output and its checkpoints, all below ``root``."""

    def __init__(self, spark: SparkSession, root: str, charges: DataFrame, cancellation_effects: DataFrame):
        self.spark, self.root = spark, root.rstrip("/")
        applied = registry.applied_cancellations(cancellation_effects)
        terms = charges.select("charge_id", "charge_type", "total_amount", "description").join(
            applied.select("charge_id", "cancelled_seq"), "charge_id", "left")
        # Read by every batch: written once.
        self.terms = write_and_read(spark, terms, "terms")
        self.versions = write_and_read(spark, registry.account_versions(charges), "versions")

    def run(self, source: str, **options: object) -> None:
        """Take in everything new in the folder ``source``, then stop. ``options`` are those of Spark's file stream."""
        commands = self.spark.read.schema(COMMAND_SCHEMA).parquet(source)
        rows = self._resolved(self.spark.readStream.schema(COMMAND_SCHEMA).options(**options).parquet(source))
        claimable = (F.col("kind") == "callback") & ~F.col("invalid")
        claims = rows.groupBy(*[F.when(claimable, F.col(name)).alias(name) for name in ("bank_code", "bank_reference")]).agg(
            F.min(F.when(claimable & F.col("charge_id").isNotNull(), F.struct("seq", "charge_id"))).alias("claim"), F.max("seq").alias("last"))
        self._run(claims, "claims", lambda keys, batch: self._label(commands, keys, batch))

        labelled = self.spark.readStream.schema(CLAIMS_SCHEMA).parquet(f"{self.root}/claims")
        is_claim = F.col("role") == "claim"
        totals = labelled.groupBy(F.when(F.col("role").isin("claim", "inquiry"), F.col("charge_id")).alias("charge_id")).agg(
            F.sum(F.when(is_claim, F.col("amount"))).alias("total"), F.count(F.when(is_claim, 1)).alias("n"), F.max("seq").alias("last"))
        self._run(totals, "decisions", self._decide)

    def decisions(self) -> DataFrame:
        return read_output(self.spark, f"{self.root}/decisions", DECISIONS_SCHEMA)

    def answers(self) -> DataFrame:
        return read_output(self.spark, f"{self.root}/answers", ANSWERS_SCHEMA)

    def _run(self, keys: DataFrame, name: str, process: Callable[[DataFrame, int], None]) -> None:
        """Hand every micro-batch's keys, with their state after it, to ``process``."""
        def handle(batch: DataFrame, batch_id: int) -> None:
            batch = batch.persist()
            try:
                process(batch, batch_id)
            finally:
                batch.unpersist()

        before = self.spark.conf.get(STATE_STORE[0])
        self.spark.conf.set(*STATE_STORE)
        try:
            query = keys.writeStream.outputMode("update").foreachBatch(handle).option(
                "checkpointLocation", f"{self.root}/checkpoints/{name}").trigger(availableNow=True).start()
        finally:
            self.spark.conf.set(STATE_STORE[0], before)
        run_to_end(query)

    def _of_batch(self, rows: DataFrame, keys: DataFrame, name: str, batch: int) -> DataFrame:
        """The rows of a micro-batch, by their seqs."""
        rows = rows.where(F.col("seq") <= keys.agg(F.max("last")).first()[0])
        for earlier in range(batch - 1, -1, -1):  # the one before, unless that held copies only
            reached = read_output(self.spark, f"{self.root}/{name}/batch={earlier}", CLAIMS_SCHEMA).agg(F.max("seq")).first()[0]
            if reached is not None:
                return rows.where(F.col("seq") > reached)
        return rows

    def _resolved(self, commands: DataFrame) -> DataFrame:
        callbacks = ingest.conform_callback_bodies(commands.where("kind = 'callback'")).drop("body")
        inquiries = ingest.conform_inquiry_bodies(commands.where("kind = 'inquiry'")).withColumn("kind", F.lit("inquiry"))
        return registry.resolve_live_accounts(callbacks.unionByName(inquiries, allowMissingColumns=True), self.versions, only_when=~F.col("invalid"))

    def _label(self, commands: DataFrame, keys: DataFrame, batch: int) -> None:
        claims = keys.where("claim is not null").select(F.col("bank_code").alias("_bank"), F.col("bank_reference").alias("_reference"), "claim")
        rows = self._resolved(self._of_batch(commands, keys, "claims", batch).distinct())
        valid = (F.col("kind") == "callback") & ~F.col("invalid")
        role = (F.when(F.col("kind") == "inquiry", "inquiry").when(F.col("invalid"), "invalid").when(F.col("seq") == F.col("claim.seq"), "claim")
                .when(F.col("seq") > F.col("claim.seq"), "duplicate").otherwise("unresolved"))
        (rows.join(claims, valid & (F.col("bank_code") == F.col("_bank")) & (F.col("bank_reference") == F.col("_reference")), "left")
         .withColumns({"role": role, "claim_seq": F.col("claim.seq"), "claim_charge_id": F.col("claim.charge_id")})
         .select(*CLAIMS_SCHEMA.names).write.mode("overwrite").parquet(f"{self.root}/claims/batch={batch}"))

    def _decide(self, keys: DataFrame, batch: int) -> None:
        rows = self._of_batch(self.spark.read.schema(CLAIMS_SCHEMA).parquet(f"{self.root}/claims"), keys, "decided", batch).persist()
        own = rows.where("role = 'claim'").groupBy("charge_id").agg(F.sum("amount").alias("own_total"), F.count("*").alias("own_n"))
        zero = F.lit(0)
        carried = keys.where("charge_id is not null").join(own, "charge_id", "left").select(
            "charge_id", (F.coalesce("total", zero) - F.coalesce("own_total", zero)).alias("claimed_sum"), (F.col("n") - F.coalesce("own_n", zero)).alias("claims"))
        slicing = seq_slicing(rows)
        known = settlement.with_earlier_claims(rows, self.terms, *slicing, carried).persist()
        settlement.with_outcomes(known.where("kind = 'callback'")).select(*DECISIONS_SCHEMA.names).write.mode("overwrite").parquet(
            f"{self.root}/decisions/batch={batch}")
        # A charge that is not open-ended settles with the claim that reaches its total.
        settled = ~F.col("first") & (F.col("prior") >= F.col("total_amount")) & ~F.coalesce(F.col("charge_type") == "OPEN", F.lit(False))
        closed = F.coalesce(settled, F.lit(False)) | F.coalesce(F.col("cancelled_seq") < F.col("seq"), F.lit(False))
        inquiry.with_answers(known.where("kind = 'inquiry'"), closed).write.mode("overwrite").parquet(f"{self.root}/answers/batch={batch}")
        rows.select("seq").agg(F.max("seq").alias("seq")).write.mode("overwrite").parquet(f"{self.root}/decided/batch={batch}")
        known.unpersist()
        rows.unpersist()


#: Every command of a live gateway in one row layout: kind is 'callback', 'charge' or 'cancellation'.
LIVE_COMMAND_SCHEMA = T.StructType(
    COMMAND_SCHEMA.fields + [f for f in schemas.CHARGE_REQUESTS if f.name not in ("seq", "received_at")]
    + [schemas.CANCELLATIONS["reason"]])


class LiveSettlementStream(SettlementStream):
    """Settlement that takes in charges, accounts and cancellations while it runs.

    A third query lands charge requests and cancellations in a table, before the callbacks of the same run are
    decided. The registry is derived from all that has landed. Commands arrive in seq order, and a decision
    looks only at lower seqs, so later commands never change it.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def run(self, source: str, **options: object) -> None:
        commands = self.spark.readStream.schema(LIVE_COMMAND_SCHEMA).options(**options).parquet(source)
        run_to_end(commands.where("kind in ('charge', 'cancellation')").writeStream.format("parquet").option("path", f"{self.root}/registry").option(
            "checkpointLocation", f"{self.root}/checkpoints/registry").trigger(availableNow=True).start())
        landed = self.spark.read.schema(LIVE_COMMAND_SCHEMA).parquet(f"{self.root}/registry")
        requests, cancellations = (landed.where(F.col("kind") == kind).select(*schema.names)
                                   for kind, schema in (("charge", schemas.CHARGE_REQUESTS), ("cancellation", schemas.CANCELLATIONS)))
        charges = write_and_read(self.spark, ingest.registered_charges(ingest.ingest_charge_requests(requests)), "charges")
        super().__init__(self.spark, self.root, charges, registry.cancellation_effects(cancellations, charges))
        super().run(source, **options)


def live_commands(charge_requests: DataFrame, cancellations: DataFrame, callbacks: DataFrame) -> DataFrame:
    """The three command tables as rows of one log."""
    log = callbacks_as_commands(callbacks)
    for table, kind in ((charge_requests, "charge"), (cancellations, "cancellation")):
        log = log.unionByName(table.withColumn("kind", F.lit(kind)), allowMissingColumns=True)
    return log.select(*LIVE_COMMAND_SCHEMA.names)


def callbacks_as_commands(raw_callbacks: DataFrame) -> DataFrame:
    return raw_callbacks.select("seq", "received_at", F.lit("callback").alias("kind"), "body")


def inquiries_as_commands(raw_inquiries: DataFrame) -> DataFrame:
    return raw_inquiries.select("seq", "received_at", F.lit("inquiry").alias("kind"), "body")


def dedupe_labels(decisions: DataFrame) -> DataFrame:
    """Claim labels of the decisions: INVALID, DUPLICATE, UNRESOLVED or CLAIM with claim_seq."""
    label = (F.when(F.col("outcome") == settlement.REJECTED_INVALID_REQUEST, F.lit("INVALID"))
             .when(F.col("outcome") == settlement.DUPLICATE, F.lit("DUPLICATE"))
             .when(F.col("outcome") == settlement.REJECTED_INVALID_VA, F.lit("UNRESOLVED"))
             .otherwise(F.lit("CLAIM")))
    return decisions.select("seq", "bank_code", "bank_reference", label.alias("label"),
                            F.when(F.col("outcome").isin(settlement.DUPLICATE, settlement.ACCEPTED,
                                                         settlement.REJECTED_CHARGE_CLOSED),
                                   F.col("claim_seq")).alias("claim_seq"))
