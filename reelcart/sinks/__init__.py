"""Writers for tables, text reports and image files, plus incrementally updated tables."""
