"""A multi-tenant service-desk warehouse on Spark: raw records in, history and dashboards out."""

__version__ = "0.1.0"
