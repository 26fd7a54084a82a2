"""Preparation of language-model training data: de-duplication, scoring, filtering, extraction and mixing."""
