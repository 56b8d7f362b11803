"""Operators that turn a large text corpus into training sequences.

Each module holds one operator as a ``DataFrame -> DataFrame`` function;
``queries`` applies them to the stored tables.
"""
