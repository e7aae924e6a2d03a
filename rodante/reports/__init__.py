"""Vehicle market reports based on exact aggregations.

Like the conformed star schema, the reports count each registration once. They query source rows
directly so that each report reads only the columns it needs.
"""
