"""Title and link analytics for crawled page collections, built on PySpark."""

__version__ = "0.1.0"
