"""Mapping-driven, incremental loading of railway freight reports on Apache Spark."""

__version__ = "0.1.0"
