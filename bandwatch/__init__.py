"""Rule-driven threshold alerting and analytics for building sensors, on PySpark."""

__version__ = "0.1.0"
