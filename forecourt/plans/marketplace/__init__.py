"""Marketplace plans: dealer listings, traffic, opportunities, bookings, prices and revenue."""
