"""ML models whose features or training examples come from proximity joins."""
