"""Column functions: tolerant JSON decoding, timestamps, JSON encoding, hash buckets."""
