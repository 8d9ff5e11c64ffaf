"""Operators for preparing language-model training text on Spark.

Each module holds one operator that takes and returns DataFrames; ``queries``
applies them to a folder of tables.  Nothing outside this subpackage imports it.
"""
