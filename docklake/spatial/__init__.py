"""Spatial analysis of stations: neighbours, clusters, transfers and flows."""
