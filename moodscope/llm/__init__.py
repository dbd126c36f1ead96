"""Operators that prepare text for training language models.

Each module holds one operator with a general interface and the query that applies it to
the ``documents``, ``pages`` or ``conversations`` table. Nothing outside this package
imports it.
"""
