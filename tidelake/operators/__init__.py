"""DataFrame operators: versioned tables, keyed collapse, offsets, metadata and quality."""
