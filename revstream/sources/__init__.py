"""Decoders for the raw inputs, and the readers and writers of tables."""
