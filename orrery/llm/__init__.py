"""Preparation of language-model training data: deduplication, extraction, identification, mixing and tokens."""
