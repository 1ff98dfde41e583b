"""Composed jobs: ingestion, preprocessing, reports and their entry points."""
