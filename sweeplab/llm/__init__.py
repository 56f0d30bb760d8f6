"""Operators that prepare training text: filtering, deduplication, mixing, sharding, tokens and language models.

Nothing else in the library imports this package.
"""
