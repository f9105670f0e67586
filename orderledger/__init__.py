"""Order reconciliation and sales analytics for a multi-channel shop, built on PySpark."""

__version__ = "0.1.0"
