"""Approximate aggregations using bounded-size sketches, for metrics costly to compute exactly."""
