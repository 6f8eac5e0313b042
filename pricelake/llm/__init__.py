"""Operators that prepare text for language-model training: duplicates, filters, mixing and sharding."""
