"""Machine learning models. Features are Spark aggregations, and every model has a fixed size."""
