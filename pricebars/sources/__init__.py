"""Readers of the stored tables and adapters that turn them into bars."""
