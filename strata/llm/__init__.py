"""Operators that prepare text for training language models, and their queries.

Each module holds one operator with a general interface and the query that
applies it to the stored tables.  Nothing outside this package imports it.
"""
