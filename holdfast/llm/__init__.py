"""Operators of a training-data pipeline: scoring, filtering, deduplication and encoding of text.

Each module holds one operator with a general DataFrame interface and, below
it, the job that applies the operator to a folder of tables.  Nothing outside
this package imports it.
"""
