"""Time-series loading, analysis and export for factory telemetry, on Apache Spark."""

__version__ = "0.1.0"
