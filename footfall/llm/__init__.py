"""Preparation of language-model training data: cleaning, deduplication, scoring, mixing and encoding of texts."""
