"""Reporting layer: date dimension, star schema, saved views, measures and KPI grading."""
