"""Payment analytics on Apache Spark: loading, validation, risk scoring, reports and streaming."""

__version__ = "0.1.0"
