"""Reconcile cross-referenced identifiers between the systems and propose changes."""
