"""Preparation of text, web and embedding tables for language-model training."""
