"""SQL scripts over the star tables, written in Spark SQL."""
