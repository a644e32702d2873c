"""Composed plans: validation, curation, profiles, analytics and the full run."""
