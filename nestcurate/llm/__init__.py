"""Operators that prepare text corpora for model training: filters, deduplication, mixing and sharding."""
