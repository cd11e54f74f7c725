"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general DataFrame interface, and a thin
function of ``(spark, folder)`` that applies it to the tables in a folder.
"""
