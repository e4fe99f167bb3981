"""Margin, reconciliation, refund and trend reports that supplement the profit and loss tables."""
