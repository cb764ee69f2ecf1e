"""Data quality checks for the feed: duplicates, malformed values, late data and report periods."""
