"""Preparing text corpora for language-model training: operators that clean, select and shard documents.

Each operator module has functions on DataFrames with their own parameters; ``jobs``
applies them to the ``documents``, ``pages``, ``benchmark`` and ``embeddings`` tables.
"""
