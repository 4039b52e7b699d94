"""Operators for preparing language-model training data: counting, scoring, filtering, deduplicating, mixing."""
