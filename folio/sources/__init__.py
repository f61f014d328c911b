"""Readers: raw Parquet tables, document listings, result files and ledger lines."""
