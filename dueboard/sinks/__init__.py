"""Sinks for partitioned tables, stored reports and workbook files."""
