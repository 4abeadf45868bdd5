"""Readers: chart tables, raw chart CSV lines, CSV files and the series source."""
