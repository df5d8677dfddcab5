"""Data quality checks for the feed, landed batches, sensors, inventory and stored tables."""
