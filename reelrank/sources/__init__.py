"""Readers for input tables and raw CSV deliveries, and writers for job output."""
