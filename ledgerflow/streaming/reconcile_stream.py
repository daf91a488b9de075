"""Streaming statement reconciliation: each statement file once, as it lands.

Every file arrives whole within one micro-batch.  The ledger is read whole
before the stream starts.  Results and failure records of a batch are written
under its batch id (a replayed batch overwrites its own output), so restarts
neither repeat nor lose a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerflow.operators import reconcile
from ledgerflow.sinks.tables import read_output
from ledgerflow.sources.statements import landed_statement_files, number_lines
from ledgerflow.streaming.replay import run_to_end

RESULT_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("bank_code", T.StringType()),
    T.StructField("settlement_date", T.DateType()), T.StructField("total_records", T.LongType()),
    T.StructField("matched_records", T.LongType()), T.StructField("discrepancy_records", T.LongType())])
FAILURE_SCHEMA = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType()),
                               T.StructField("line", T.StringType())])
OUTCOME_SCHEMA = T.StructType([
    *RESULT_SCHEMA[:3], T.StructField("status", T.StringType()), *RESULT_SCHEMA[3:],
    T.StructField("error_line_no", T.LongType()), T.StructField("error_line", T.StringType())])


class ReconcileStream:
    def __init__(self, spark: SparkSession, root: str, ledger: DataFrame):
        self.spark, self.root = spark, root.rstrip("/")
        self.ledger = ledger

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            lines = reconcile.statement_lines(batch)
            reconcile.failed_files(lines).write.mode("overwrite").parquet(f"{self.root}/failures/batch={batch_id}")
            reconcile.reconcile_statements(batch, self.ledger).write.mode("overwrite").parquet(
                f"{self.root}/results/batch={batch_id}")
        finally:
            batch.unpersist()

    def results(self) -> DataFrame:
        return read_output(self.spark, f"{self.root}/results", RESULT_SCHEMA)

    def failures(self) -> DataFrame:
        return read_output(self.spark, f"{self.root}/failures", FAILURE_SCHEMA)

    def take_in(self, landing: str) -> None:
        """Reconcile the files that are new in the folder ``landing`` since the last call, then stop."""
        def process(batch: DataFrame, batch_id: int) -> None:
            reconcile.file_outcomes(number_lines(batch), self.ledger).write.mode("overwrite").parquet(f"{self.root}/files/batch={batch_id}")

        run_to_end(landed_statement_files(self.spark, landing).writeStream.foreachBatch(process)
                   .option("checkpointLocation", f"{self.root}/files-checkpoint").trigger(availableNow=True).start())

    def files(self) -> DataFrame:
        """The outcome of every file taken in so far."""
        return read_output(self.spark, f"{self.root}/files", OUTCOME_SCHEMA)
