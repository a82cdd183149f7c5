"""Building blocks for preparing language-model training text with Spark.

Each module holds one operator: it takes DataFrames, keeps the heavy work in
Spark tasks and returns a DataFrame.  ``plans`` has ready-made jobs that read
a folder of tables and return compact results.
"""
