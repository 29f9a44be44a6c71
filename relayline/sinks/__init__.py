"""Where messages go: topics through a publisher client, Parquet folders, receipts tables."""
