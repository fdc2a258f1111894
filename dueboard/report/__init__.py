"""Builders for the deadline report's seven tables, workbook, digest and email envelope."""
