"""Typed inputs: snapshot tables, CSV exports, saved graph downloads and lookup responses."""
