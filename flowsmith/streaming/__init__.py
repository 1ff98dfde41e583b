"""Structured Streaming jobs over landing flows and feed lines.

Every job reads a file landing zone as a stream, keeps its progress and
state in a checkpoint folder, and writes through a sink that is exact on
restart: Spark's file sink (committed files only), or per-batch snapshots
that a reader resolves to the latest batch per key.
"""
