"""Reusable DataFrame plan patterns that keep tasks bounded and balanced under data skew."""
