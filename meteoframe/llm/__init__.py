"""Preparation of text and vectors for training large language models."""
