"""Sketch- and sample-based approximations for queries that would otherwise shuffle the entire raw table."""
