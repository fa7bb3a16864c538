"""Column expressions: parsing, text standardization, money and calendar arithmetic."""
