"""Delivery-time analytics on Spark: features, models and estimates from an order history."""

__version__ = "0.1.0"
