"""Preparing text, web pages and embeddings for language-model training.

Each module holds one operator on DataFrames; ``queries`` applies them to the
``documents``, ``pages`` and ``embeddings`` tables.
"""
