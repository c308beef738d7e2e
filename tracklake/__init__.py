"""A data lake for playlist exports with landing, bronze and silver layers, built on stock Spark."""

__version__ = "0.1.0"
