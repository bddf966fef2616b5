"""Spark jobs that score a city's locations by short-trip demand and by safety."""
