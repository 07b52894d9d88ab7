"""Model training, tuning and inspection with Spark MLlib."""
