"""Readers for the input tables, HTTP sources that land API bodies, and target tables."""
