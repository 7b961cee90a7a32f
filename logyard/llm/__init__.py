"""Operators that prepare text for training language models.

Each module holds one operator with its own general interface and a job
function taking ``(spark, folder)`` that applies it to a whole table.
"""
