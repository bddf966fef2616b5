"""Scoring logic, implemented as DataFrame transformations."""
