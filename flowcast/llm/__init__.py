"""Operators that prepare text corpora for training language models.

Each module implements one DataFrame transformation, and :mod:`flowcast.llm.jobs` applies them to the
tables in a data directory. Nothing else in the library depends on this package.
"""
