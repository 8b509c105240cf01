"""Movie ratings: ingestion of dirty text data, statistics, text reports and models.

Throughout this package, duplicate rows and out-of-range ratings are treated like any other row,
and movies are identified by ID, never by title.
"""
