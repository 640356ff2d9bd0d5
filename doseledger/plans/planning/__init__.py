"""Dose validation and planning based on the schedule's intervals and dependencies."""
