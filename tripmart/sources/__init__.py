"""Readers and writers: landing files and tables, zones, extracts, JDBC, records."""
