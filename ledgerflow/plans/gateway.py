"""Shared building blocks of the settlement jobs: the registered charges, the
account registry, applied cancellations and the decisions over the command tables.

Tables that several stages of a job read (the registry, normalized callbacks)
are checkpointed once into the shared folder, which cuts their lineage and keeps
each job from recomputing them per branch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import ingest, registry, settlement
from ledgerflow.session import cut_lineage
from ledgerflow.sources.tables import read_table


# Read by several stages of a job: the registry (small next to the callbacks)
# and the normalized callbacks (parsed once, not once per consumer).
REGISTRY_TABLES = frozenset({"registered_charges", "account_versions", "cancellation_effects",
                             "callbacks_normalized"})


class Gateway:
    """Views of the gateway's command-side state over one folder of tables.

    ``materialize`` names the tables written once per job and read back
    (default: the registry); the rest stay lazy.  ``callbacks_table`` names the callbacks to decide.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, materialize=REGISTRY_TABLES,
                 callbacks_table: str = "callbacks"):
        self.spark, self.tables_dir, self.callbacks_table = spark, tables_dir, callbacks_table
        self.materialize = frozenset(materialize or ())
        self._memo: dict[str, DataFrame] = {}

    def _keep(self, name: str, build) -> DataFrame:
        if name not in self._memo:
            df = build()
            self._memo[name] = cut_lineage(df) if name in self.materialize else df
        return self._memo[name]

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    def ingested(self) -> DataFrame:
        return self._keep("charge_requests_checked",
                          lambda: ingest.ingest_charge_requests(self.table("charge_requests")))

    def charges(self) -> DataFrame:
        return self._keep("registered_charges", lambda: ingest.registered_charges(self.ingested()))

    def versions(self) -> DataFrame:
        return self._keep("account_versions", lambda: registry.account_versions(self.charges()))

    def cancellation_effects(self) -> DataFrame:
        return self._keep("cancellation_effects",
                          lambda: registry.cancellation_effects(self.table("cancellations"), self.charges()))

    def applied_cancels(self) -> DataFrame:
        return registry.applied_cancellations(self.cancellation_effects())

    def callbacks(self) -> DataFrame:
        return self._keep("callbacks_normalized", lambda: ingest.normalize_callbacks(self.table(self.callbacks_table)))

    def decisions(self) -> DataFrame:
        def build():
            return settlement.settle_payments(self.callbacks(), self.charges(), self.versions(),
                                              self.applied_cancels(),
                                              slicing=settlement.seq_slicing(self.table(self.callbacks_table)))
        return self._keep("decisions", build)

    def state(self, decisions: DataFrame | None = None) -> DataFrame:
        d = self.decisions() if decisions is None else decisions
        return settlement.charge_state(self.charges(), d, self.applied_cancels())
