"""Preparation of training text for language models: filtering, deduplication, privacy, tokenizing and packing.

Nothing else in the library depends on this subpackage.
"""
