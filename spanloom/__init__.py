"""Spanloom: distributed-tracing pipelines and analytics on PySpark."""

from spanloom.settings import AttributeKeys, Windowing

__all__ = ["AttributeKeys", "Windowing"]
__version__ = "0.1.0"
