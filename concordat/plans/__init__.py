"""Runnable jobs that read a snapshot and publish dated files or merged tables."""
