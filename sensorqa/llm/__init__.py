"""Operators that prepare text corpora for language-model training.

Every operator takes and returns DataFrames, reads whole texts and whole
tables, and writes intermediate tables only under ``spark.checkpoint.dir``.
"""
