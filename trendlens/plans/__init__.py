"""Definitions, transformation steps and publishing jobs for the six reports."""
