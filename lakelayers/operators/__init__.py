"""Reusable ``DataFrame -> DataFrame`` transformations, independent of the sales schema."""
