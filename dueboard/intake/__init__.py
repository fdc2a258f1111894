"""Locate the ticket export for each scheduled run in the stored email."""
