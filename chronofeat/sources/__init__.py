"""Declared schemas, readers and writers of the pipeline's tables."""
