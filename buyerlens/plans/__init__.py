"""Whole plans built from the operators: customer 360, reports, refresh runs and query entry points."""
