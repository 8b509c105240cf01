"""Readers for Parquet tables, text and CSV files, image folders and line streams."""
