"""Operators that prepare text corpora for training language models.

Each module holds one operator as a function over DataFrames, and one function
of ``(spark, tables_dir)`` that applies it to a whole table. Spark partitions
and shuffles the rows; inside a task, texts are handled as Arrow batches.
"""
