"""Spark jobs for round-by-round fantasy-football data: load, curate, explore, model and score."""

__version__ = "0.1.0"
