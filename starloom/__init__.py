"""Starloom: a marketplace sales data warehouse built on Spark.

Text extracts are staged, conformed into a star schema, audited, validated and reported on.
``starloom.plans.warehouse.Warehouse`` runs the loads; ``python -m starloom`` is the CLI entry point.
"""

__version__ = "0.1.0"
