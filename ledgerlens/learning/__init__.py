"""Balanced random forest ensemble, its evaluation, and other models built on account features."""
