"""Approximate aggregations using bounded-size sketches, for cases where exact results are too expensive."""
