"""Mix sources to target weights using only Spark SQL functions."""
