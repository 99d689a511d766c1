"""Native Spark column expressions shared by the query plans."""
