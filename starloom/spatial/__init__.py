"""Spatial analysis of vehicle density and charging hub placement."""
