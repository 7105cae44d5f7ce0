"""Forecasts, station clustering and other fitted models."""
