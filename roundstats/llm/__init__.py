"""Operators that turn raw text, web pages and conversations into training data for language models.

The rest of the package does not depend on this subpackage.
"""
