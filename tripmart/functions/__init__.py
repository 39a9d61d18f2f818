"""Column expressions and header rules shared by every layer."""
