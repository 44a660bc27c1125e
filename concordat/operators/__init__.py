"""Domain-agnostic DataFrame operators that stay distributed under data skew."""
