"""Scores, recommendations, trends, narrative reports and models."""
