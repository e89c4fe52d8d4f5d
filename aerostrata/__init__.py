"""Spark pipelines that load airport, airspace and obstacle feeds into a medallion architecture."""

__version__ = "0.1.0"
