"""Predefined plans: each takes a SparkSession and the folder containing the lab's tables, and returns a DataFrame.

Plans that write data accept an optional `output` folder, which defaults to a new folder under
`spark.checkpoint.dir`. A `*_SQL` constant next to a plan is its reference query in DuckDB SQL, written
for clarity rather than scale; the tests compare the two results.
"""
