"""Read the CRM snapshot and keep the CRM in sync with the operational tables."""
