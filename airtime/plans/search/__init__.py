"""Paid search: ad clicks with their sessions, calls and conversions."""
