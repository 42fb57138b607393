"""Column expressions: text and time parsing, calendar parts, transforms and safe arithmetic."""
