"""Musterbook loads messy factory workforce spreadsheets into a star schema using Spark."""

__version__ = "0.1.0"
