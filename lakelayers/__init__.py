"""A layered sales warehouse (bronze, history, silver, gold) built from plain Spark jobs over Parquet."""

__version__ = "0.2.0"
