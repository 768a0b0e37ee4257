"""Data lake jobs that operate on a key-based object store."""
