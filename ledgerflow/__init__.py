"""ledgerflow: payment settlement and ledger analytics on Spark.

The package decides bank payment callbacks against charges payable through
several virtual accounts, rebuilds reporting tables from the gateway's event
log, reconciles bank statements, audits load-test runs against the ledger and
profiles request latency.  Every operator is a function from DataFrames to a
DataFrame, so operators compose with ``DataFrame.transform`` and run unchanged
on a laptop or a cluster.

Sub-packages:

* ``sources``   - readers with declared schemas (tables, event log, statements, metric exports)
* ``functions`` - column expressions shared by the operators (blank tests, money, ids, formats)
* ``operators`` - the batch operators, grouped by domain
* ``sinks``     - writers: materialised tables and the versioned read model
* ``streaming`` - Structured Streaming forms of settlement, projection and reconciliation
* ``plans``     - whole jobs over a folder of input tables, one function per report
"""

__version__ = "0.1.0"
