"""Load, model and analyse bike-share trips on Apache Spark."""

__version__ = "0.1.0"
