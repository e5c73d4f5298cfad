"""Machine learning jobs. Like the batch jobs, each takes a SparkSession and a data directory."""
