"""Training-data operators: quality rules, near duplicates, secrets, packing, mixing and more.

Each module holds one operator over DataFrames and a job function of ``(spark, sf_dir)`` that applies
it to whole tables. Nothing outside this package imports it.
"""
