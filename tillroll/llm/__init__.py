"""Text operations for preparing language-model training data.

Each module holds one operation as functions on DataFrames; ``jobs`` applies
them to a folder of tables. Numpy code runs inside Spark tasks on one Arrow
batch at a time, so a task's memory depends on its longest text, not on the
number of rows.
"""
