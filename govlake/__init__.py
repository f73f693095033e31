"""Inventory, governance and risk analytics for an organisation's AI agents, on Spark."""

__version__ = "0.1.0"
