"""Operators that turn a text corpus into training data: filtering, deduplication, scoring and tokenisation.

Unless documented otherwise, they read the `doc_id` and `text` columns and ignore all others.
"""
