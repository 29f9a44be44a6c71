"""End-to-end jobs. Each takes a SparkSession and the folder holding the relay's
tables (one Parquet dataset per table) and returns the job's result DataFrame.
Jobs with side effects (sends, landing, merges) keep their state in a fresh
folder under the cluster's shared checkpoint folder."""
