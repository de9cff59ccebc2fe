"""The analyses bound to the input tables: each function takes a Spark
session and the folder holding the tables and returns a lazy DataFrame."""
