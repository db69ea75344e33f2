"""Readers of the input tables and the workspace where jobs store their outputs."""
