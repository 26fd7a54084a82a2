"""Structured Streaming jobs: file inbox ingestion and live totals."""
