"""Operators that prepare text for training language models.

Each module holds one operator: a function from DataFrame to DataFrame that
runs on Spark at any size. ``playmart.llm.jobs`` applies them to stored tables.
"""
