"""Preparation of language-model training text: deduplication, filtering, tokenizing and packing."""
