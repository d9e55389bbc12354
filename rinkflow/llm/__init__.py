"""Operators for preparing text corpora: deduplication, extraction, tokens, search, scoring, mixing."""
