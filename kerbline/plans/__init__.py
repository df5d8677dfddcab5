"""Batch jobs that land raw data and maintain the stored tables."""
