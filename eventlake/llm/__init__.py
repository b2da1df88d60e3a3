"""Preparation of language-model training data: filters, de-duplication,
mixing, formatting, packing and search over documents and embeddings."""
