"""Operators for preparing text corpora: tokenizing, deduplication, filtering, scoring, packing and archives."""
