"""Readers: the message log (batch and streaming) and raw files."""
