"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface over DataFrames and a
thin function of ``(spark, tables)`` that applies it to a folder of tables.
"""
