"""Relational, data-quality and de-duplication operators built from DataFrame calls."""
