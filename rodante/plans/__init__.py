"""Building, publishing and exporting the star schema: one fact table and four dimensions."""
