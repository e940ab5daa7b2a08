"""Preparation of text corpora for language-model training: extraction, deduplication, cleaning, mixing."""
