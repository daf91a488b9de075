"""Command line: run one job over a folder of tables and write its result.

    python -m ledgerflow <job> <tables_dir> <output_dir> [--master local[8]]
    python -m ledgerflow audit-gate <tables_dir> <output_dir>   # exit status 1 when a run fails

The session's ``spark.checkpoint.dir`` names the shared folder for checkpoints
and materialised tables; pass it with ``--conf spark.checkpoint.dir=...``.  The
output folder must not exist yet.
"""

from __future__ import annotations

import argparse
import sys

from ledgerflow.plans import (audit_jobs, channel_jobs, migration_jobs, projection_jobs, reconcile_jobs,
                              settlement_jobs, stream_jobs)
from ledgerflow.session import build_session

JOBS = {
    "settle": settlement_jobs.settle_callbacks,
    "charge-state": settlement_jobs.charge_state,
    "account-state": settlement_jobs.account_state,
    "refunds": settlement_jobs.double_settlements,
    "collections": settlement_jobs.collection_by_client_type,
    "answer-inquiries": channel_jobs.answer_inquiries,
    "settle-all-channels": channel_jobs.settle_all_channels,
    "emit-events": channel_jobs.emit_events,
    "rebuild-ledger": projection_jobs.rebuild_ledger,
    "rebuild-charges": projection_jobs.rebuild_charges,
    "rebuild-accounts": projection_jobs.rebuild_accounts,
    "publish-read-model": projection_jobs.write_read_model,
    "reconcile": reconcile_jobs.reconcile_statements,
    "audit-summary": audit_jobs.audit_summary,
    "latency-profile": audit_jobs.stage_latency_profile,
    "run-summary": audit_jobs.run_summary,
    "migrate": migration_jobs.migrate_opening_balances,
    "settle-stream": stream_jobs.settle_callbacks_stream,
    "project-stream": stream_jobs.project_event_stream,
}


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerflow")
    parser.add_argument("job", choices=sorted([*JOBS, "audit-gate"]))
    parser.add_argument("tables_dir")
    parser.add_argument("output_dir")
    parser.add_argument("--master", default=None)
    parser.add_argument("--conf", action="append", default=[], help="key=value Spark setting")
    args = parser.parse_args(argv)
    conf = dict(kv.split("=", 1) for kv in args.conf)
    spark = build_session(args.master, conf=conf)
    job = audit_jobs.audit_summary if args.job == "audit-gate" else JOBS[args.job]
    result = job(spark, args.tables_dir)
    result.write.mode("errorifexists").parquet(args.output_dir)
    if args.job == "audit-gate":
        failed = spark.read.parquet(args.output_dir).filter("NOT passed").count()
        return 1 if failed else 0
    return 0


if __name__ == "__main__":
    sys.exit(main())
