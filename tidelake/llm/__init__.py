"""Operators that prepare text, vectors and web archives for language-model training."""
