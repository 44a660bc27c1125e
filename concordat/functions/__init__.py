"""Column expressions for text formatting, strict JSON parsing, fuzzy dates and person names."""
