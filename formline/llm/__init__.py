"""Operators that prepare a large text corpus for training: filters, near-duplicate removal, mixing, tokens, shards."""
