"""Built-in plans: each takes a SparkSession and a directory of the lender's Parquet tables, and returns a DataFrame.

A plan derives everything it needs from those tables. Any intermediate tables are written to a
new datamart in the shared folder. The ``sql`` folder contains plain SQL equivalents of most
plans.
"""
