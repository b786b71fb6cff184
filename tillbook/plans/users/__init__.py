"""Validation, normalized tables and audience KPIs for user directories."""
