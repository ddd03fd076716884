"""Reconciliation of stock and production movements between a source and a target ERP."""

__version__ = "0.1.0"
