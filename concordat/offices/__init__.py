"""Resolve offices against the graph and convert them to statements."""
