"""tillroll: the data work of an online shop on Spark.

Loads, quality checks, business figures, streams, reports and synthetic data
for the shop's users, products, orders, order lines and payments. Start with
``tillroll.jobs`` (one ``(spark, source_dir)`` function per query) or the
operators in ``tillroll.operators``, which take DataFrames.
"""
