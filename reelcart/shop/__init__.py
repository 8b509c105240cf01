"""E-commerce analytics: sales, reviews, delivery, customers, sellers and baskets.

Throughout this package, ids are opaque (numeric or string), null ids never match in joins,
duplicate rows are counted, and monetary amounts are summed exactly as decimals.
"""
