"""Readers that parse input tables and folders of raw files into rows of cells."""
