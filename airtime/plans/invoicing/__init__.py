"""Invoicing jobs that turn priced usage into lines, statements, review tasks and opportunities."""
