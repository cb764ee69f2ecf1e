"""Sales, usage and royalty analytics for a marketplace of digital goods, on Spark."""

__version__ = "0.1.0"
