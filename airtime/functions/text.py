"""Cleaning and parsing of strings from user input and upstream systems."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from airtime.functions import ColumnOrName, as_column

# The code points with the Unicode White_Space property.
WHITESPACE_CHARS = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The string that upstream exports write in place of null.
NULL_PLACEHOLDER = "None"


def strip(text: ColumnOrName, characters: str = WHITESPACE_CHARS) -> Column:
    """Trim `characters` (whitespace by default) from both ends of `text`."""
    return F.btrim(text, F.lit(characters))


def or_empty(value: ColumnOrName) -> Column:
    """Cast `value` to a string, replacing null with an empty string."""
    return F.coalesce(as_column(value).cast("string"), F.lit(""))


def placeholder_to_null(text: ColumnOrName) -> Column:
    """Replace the null placeholder used by upstream exports with null."""
    return F.nullif(as_column(text), F.lit(NULL_PLACEHOLDER))


def is_valid_id(text: ColumnOrName) -> Column:
    """Check that an identifier is not null, empty or the null placeholder."""
    return as_column(text).isNotNull() & ~as_column(text).isin("", NULL_PLACEHOLDER)


def format_template(template: str, *values: ColumnOrName) -> Column:
    """Fill each `%s` in `template` with the next value, rendering nulls as empty strings."""
    return F.format_string(template, *map(or_empty, values))


def extract_resource_id(resource_name: ColumnOrName, separator: str) -> Column:
    """Return the second token of a resource name such as `adGroups/1~42`, or null if absent."""
    return F.get(F.split(resource_name, re.escape(separator), 3), 1)


def normalize_postal_code(text: ColumnOrName) -> Column:
    """Normalize a postal code for comparison by uppercasing it and removing spaces."""
    return F.upper(F.replace(text, F.lit(" ")))


def split_code_list(text: ColumnOrName) -> Column:
    """Split a comma-separated list, removing double quotes but leaving elements otherwise as is."""
    return F.split(F.replace(text, F.lit('"')), ",")


def sanitize_filename(text: ColumnOrName) -> Column:
    """Replace unsafe filename characters with `_`, returning `unknown` for null or empty input."""
    sanitized = F.regexp_replace(text, r"[^\p{L}\p{N}_.-]", "_")
    return F.when(as_column(text) != "", sanitized).otherwise("unknown")


def normalize_numeric_key(text: ColumnOrName) -> Column:
    """Normalize an unsigned numeric string to a canonical key, or null for any other input.

    `7`, `007` and `7.0` give the same key. Numbers of any length keep their full precision.
    """
    text = as_column(text)
    decimal_text = F.when(text.contains("."), text).otherwise(
        F.concat(text, F.lit("."))
    )
    return F.when(text.rlike(r"\A[0-9]+(\.[0-9]+)?\z"), strip(decimal_text, "0"))
