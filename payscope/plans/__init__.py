"""Reports as functions of DataFrames, and their (spark, folder) jobs in ``jobs``."""
