"""Spark jobs that reconcile historical persons across a register, catalogue and knowledge graph."""

__version__ = "0.1.0"
