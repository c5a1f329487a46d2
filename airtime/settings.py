"""Deployment-specific defaults. Jobs accept these as parameters, so they can be overridden."""

from datetime import UTC, date, datetime

# Default run date for date-dependent jobs. It is fixed to keep runs reproducible; the CLI uses the
# current date.
RUN_DATE = date(2025, 1, 15)

# Accounts whose encoder invoices have one line per device instead of one per item.
PER_DEVICE_ACCOUNTS = ("ACC000000001",)

# Accounts whose opportunities have line totals instead of unit prices, and no advertiser.
TOTAL_PRICE_ACCOUNTS = ("ACC000000002",)

# Units of each currency per US dollar, used when the CRM has no recent rate.
USD_EXCHANGE_RATES = {"CAD": 1.40, "EUR": 0.95}

# Top-level domain of known platforms in the session feed. Set to None to use their real domains.
PLATFORM_SUFFIX = "example"

# Load history used by the replay jobs: previous loads and restated months.
FIRST_CATALOGUE_LOAD_TIME = datetime(2024, 12, 1, tzinfo=UTC)
AIRING_LOAD_DATES = (date(2024, 11, 1), RUN_DATE, RUN_DATE)
RESTATED_MONTHS = ("2024-11",)

# Train/test split: models are trained on data before this date and evaluated on the rest.
TRAINING_CUTOFF = date(2024, 12, 1)

# Base URL from which the statements directory is served.
STATEMENT_BASE_URL = "https://statements.example/"
