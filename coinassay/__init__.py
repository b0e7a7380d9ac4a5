"""A Spark lakehouse that transforms raw coin market feed responses into tested market metrics."""

__version__ = "0.1.0"
