"""Vehicle registry source tables, field definitions and parsing rules."""
