"""Concrete tables and reports of the recovery model."""
