"""Analytical models in three layers: staging, intermediate aggregates and marts."""
