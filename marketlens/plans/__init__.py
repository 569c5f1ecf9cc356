"""Restartable jobs that combine sources, transformations and storage."""
