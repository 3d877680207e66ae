"""A payment-card data warehouse on PySpark: from dirty CSV exports to marts and risk reports."""

__version__ = "0.1.0"
