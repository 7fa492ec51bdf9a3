"""Analyses over the derived tables; each returns a lazy DataFrame."""
