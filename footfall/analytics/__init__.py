"""Analytics that transform typed hits, records, stays and ranges into result tables."""
