"""Preparation of text collections for language-model training.

Each module holds one operation over DataFrames plus the job that applies it
to a folder of tables (``documents``, ``embeddings``, ``pages``). Nothing
outside this package imports it.
"""
