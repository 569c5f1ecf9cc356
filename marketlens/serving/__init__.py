"""Serving layer: profiles, listings, detail documents, national metrics and map layers."""
