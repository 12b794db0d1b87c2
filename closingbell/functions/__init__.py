"""Column expressions: parsing, market arithmetic and dates, HTML cell text."""
