"""Billing data: rated encodings, the airing archive, pricing and the month-end close."""
