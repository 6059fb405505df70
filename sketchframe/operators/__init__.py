"""Sketch operators: build, update, probe and merge sketches held as DataFrames."""
