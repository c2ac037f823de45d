"""Operators that prepare text corpora for training language models.

Each module holds one operator with its general interface and a thin job
``(spark, root) -> DataFrame`` that applies it to a whole table below ``root``.
"""
