"""Distributed fitting and tuning of the ranking model and challenger models."""
