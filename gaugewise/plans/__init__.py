"""Jobs: each reads the landed tables of a folder and runs one report or step.

Every job is a function ``(spark, root) -> DataFrame`` where ``root`` is the
folder holding the landed Parquet tables.
"""
