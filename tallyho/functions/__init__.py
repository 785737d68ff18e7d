"""Column expressions: money rounding, train/test buckets, tokenizers, log parsers, registered functions."""
