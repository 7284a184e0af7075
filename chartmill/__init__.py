"""Turn raw health-record exports into validated, versioned datasets on Apache Spark."""

__version__ = "0.1.0"
