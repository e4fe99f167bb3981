"""Profit, advertising and cross-channel analytics for an online shop, on Apache Spark."""
