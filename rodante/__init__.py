"""A vehicle-registration warehouse on Apache Spark: loads, audits, reports and streams."""

__version__ = "0.1.0"
