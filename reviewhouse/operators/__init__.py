"""Reusable DataFrame operators: current-version resolution, record assessment and key checks."""
