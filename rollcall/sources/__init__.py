"""Readers of raw tables and landed responses."""
