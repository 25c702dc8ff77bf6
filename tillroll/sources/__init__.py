"""Table readers and connectors: Parquet tables, landed feeds, index snapshots and databases."""
