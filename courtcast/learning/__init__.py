"""Training, tuning and storing models with Spark MLlib."""
