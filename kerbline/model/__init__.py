"""Core datasets shared by all jobs: events, history, current state and inventory."""
