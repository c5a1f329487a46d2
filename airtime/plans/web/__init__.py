"""Web sessions: lake tables, URLs, traffic sources and bot detection."""
