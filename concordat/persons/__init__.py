"""Summarize catalogue persons and build the commands that create their graph items."""
