"""Analyses across snapshots: trends, ticket histories, outages and data quality."""
