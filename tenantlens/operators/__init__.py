"""Reusable DataFrame operators the marts and checks are composed of."""
