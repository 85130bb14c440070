"""Spatial analyses of accidents, by coordinates and by building number."""
