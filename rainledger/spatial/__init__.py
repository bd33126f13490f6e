"""Spatial analyses: nearest-neighbour search, gap filling, grid interpolation and clustering."""
