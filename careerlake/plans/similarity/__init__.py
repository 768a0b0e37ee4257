"""Jobs that build and search player embeddings."""
