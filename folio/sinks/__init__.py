"""Writers for stored results, CSV exports, ledger snapshots and bundles."""
