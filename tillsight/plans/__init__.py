"""Logical plans shared by reports: enriched payments, metrics and the date dimension."""
