"""folio: corpus-scale data work around a document-extraction service, on Spark.

The package turns the raw inputs of an extraction service (scanned files, result
JSON files, the pending-job ledger, submission replies, status polls and upload
locations) into the tables a data team needs: what to submit next, which jobs
finished, which pages were never extracted, per-document CSV exports and
self-contained bundles.  Every operator is a function from DataFrame to
DataFrame, so operators chain with ``DataFrame.transform`` and Catalyst sees one
plan.

Sub-packages:

* ``folio.sources``   - readers for file listings, result files and ledgers
* ``folio.functions`` - column expressions (paths, JSON, redaction)
* ``folio.operators`` - the relational work: parsing, audits, intake, jobs, bundles
* ``folio.sinks``     - writers for results, CSV exports, ledger snapshots, bundles
* ``folio.plans``     - end-to-end runs (submit, collect, convert, embed)
* ``folio.streaming`` - Structured Streaming versions of intake and collection
* ``folio.queries``   - every job as a function of (spark, table folder)
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
