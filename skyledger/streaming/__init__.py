"""Resumable jobs that incrementally process incoming CSV files and the flight feed."""
