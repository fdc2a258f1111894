"""Reusable DataFrame transformations shared by reports, analytics and jobs."""
