"""Readers for round files, market responses and input tables, and storage for output tables."""
