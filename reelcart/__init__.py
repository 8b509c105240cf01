"""Spark jobs for movie ratings, e-commerce orders and camera frames."""

__version__ = "0.1.0"
