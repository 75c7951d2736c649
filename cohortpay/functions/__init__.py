"""Native Spark column expressions, with no Python UDFs."""
