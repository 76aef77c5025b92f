"""Reusable DataFrame operators composed by the jobs in ``hearth.plans``."""
