"""Builders of the derived tables and the monthly refresh that writes them."""
