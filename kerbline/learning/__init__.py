"""Models for parking usage and assistant question routing, each evaluated on a holdout week."""
