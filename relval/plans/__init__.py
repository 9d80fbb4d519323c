"""Job entry points that take a SparkSession and a source directory and connect sources, operators and the store."""
