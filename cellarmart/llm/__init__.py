"""Operators that prepare text, embeddings and conversations for training language models.

This subpackage is optional: it uses the library's shared helpers, but nothing else in the library depends on it.
"""
