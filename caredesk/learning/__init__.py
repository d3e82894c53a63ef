"""Machine learning models trained on complaints using Spark MLlib and built-in aggregations."""
