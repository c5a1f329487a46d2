"""Lenient parsing of URLs sent by browsers and trackers, including malformed ones."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from airtime.functions import ColumnOrName, as_column


def substring_after(text: ColumnOrName, separator: str) -> Column:
    """Return the substring after the first `separator`, or null if it is not found."""
    position = F.instr(text, separator)
    return F.when(position > 0, F.substr(text, position + len(separator)))


def base_url(url: ColumnOrName) -> Column:
    """Return the URL without its query string and fragment."""
    return F.substring_index(F.substring_index(url, "#", 1), "?", 1)


def extract_query_string(url: ColumnOrName) -> Column:
    """Return the URL's query string without the fragment, or null if there is none."""
    return substring_after(F.substring_index(url, "#", 1), "?")


def base_domain(url: ColumnOrName) -> Column:
    """Return the last two labels of the URL's host, unnormalized. The scheme is optional."""
    host = F.substring_index(F.substring_index(url, "//", -1), "/", 1)
    return F.substring_index(host, ".", -2)


def parse_query_parameters(url: ColumnOrName) -> Column:
    """Parse query parameters that have a value into decoded `name`/`value` structs, in order."""

    def has_value(parameter: Column) -> Column:
        return substring_after(parameter, "=") != ""

    def decode_parameter(parameter: Column) -> Column:
        name = F.substring_index(parameter, "=", 1)
        value = substring_after(parameter, "=")
        return F.struct(
            form_decode(name).alias("name"), form_decode(value).alias("value")
        )

    return F.transform(
        F.filter(F.split(extract_query_string(url), "&"), has_value), decode_parameter
    )


def form_decode(text: ColumnOrName) -> Column:
    """Decode a form-encoded string without failing on malformed input.

    A `%` that does not start an escape sequence is preserved, and invalid UTF-8 becomes U+FFFD.
    The lead byte of an encoded surrogate is replaced with an invalid byte so that the JVM emits
    one U+FFFD per byte, as Unicode recommends.
    """
    text = as_column(text)
    escaped = F.regexp_replace(text, "%(?![0-9A-Fa-f]{2})", "%25")
    escaped = F.regexp_replace(escaped, "(?i)%ED(?=%[AB])", "%FF")
    plus_decoded = F.replace(text, F.lit("+"), F.lit(" "))
    return F.when(text.contains("%"), F.url_decode(escaped)).otherwise(plus_decoded)
