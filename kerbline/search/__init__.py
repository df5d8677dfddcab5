"""Parking search by street or by proximity to an address, for single requests and batches."""
