"""Operators that prepare text corpora, pages, vectors and conversations for language-model training.

Each module holds one operator as functions over DataFrames, and a job of ``(spark, root)`` that applies
it to the corpus tables under ``root``. Nothing else in the library imports this subpackage.
"""
