"""Built-in queries. Each takes a SparkSession and a raw table directory and returns a DataFrame."""
