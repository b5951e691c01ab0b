"""Batch analytics on readings, rules, logs and alerts, written as DataFrame transformations."""
