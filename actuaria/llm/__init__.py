"""Preparation of text corpora and embeddings for language-model training."""
