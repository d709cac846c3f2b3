"""Export readers and table storage: CSV, Parquet, upserts, the run log and scratch space."""
