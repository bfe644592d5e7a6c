"""Operators that prepare text and vectors for training language models.

Each module holds one operator over DataFrames and a function of
``(spark, folder)`` that applies it to the tables of a folder.
"""
