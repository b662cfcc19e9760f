"""Jobs: each takes a Spark session and the folder of landed tables and returns its result."""
