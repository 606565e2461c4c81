"""Jobs that prepare training data: search and deduplicate embeddings and
documents, score and filter text, mix sources and pack token sequences."""
