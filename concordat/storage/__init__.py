"""Directories and tables on shared storage that survive job interruptions and executor loss."""
