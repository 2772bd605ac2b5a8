"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own docstring; ``jobs`` applies them to
the ``documents``, ``pages``, ``benchmark`` and ``labels`` tables of a folder.
"""
