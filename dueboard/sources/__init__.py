"""Readers for the input tables, stored mail listings and export workbooks."""
