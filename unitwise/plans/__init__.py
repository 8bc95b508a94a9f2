"""Analyses composed from the operators: each is a function from DataFrames to a DataFrame.

Every module also offers ``run_*`` jobs that take ``(spark, tables_dir)``, read the input
tables from that folder and return the result.
"""
