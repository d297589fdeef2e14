"""Generic operators that take a DataFrame and column names and contain no flight-specific logic."""
