"""Structured Streaming forms of settlement, projection, reconciliation and the outbox.

Stateful jobs run their batch operators inside ``foreachBatch``.  Every output
and every piece of state is written under a folder keyed by the micro-batch id,
and a batch's commit marker is written last, so a batch replayed after a crash
overwrites its own files and a committed batch is never applied twice.
"""
