"""Operators: DataFrame-to-DataFrame jobs on the parsed filings."""
