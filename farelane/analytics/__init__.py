"""Analyses of staged trips: revenue, routes and fleet demand."""
