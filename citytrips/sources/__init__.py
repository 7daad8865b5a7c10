"""Readers and writers for input tables, lake layers, the fact table, databases and saved models."""
