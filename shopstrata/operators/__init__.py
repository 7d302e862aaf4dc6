"""Skew-resistant DataFrame operators that keep tasks balanced when a table has hot keys."""
