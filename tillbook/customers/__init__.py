"""Storefront customer analytics: buyers, discount code usage and refund risk."""
