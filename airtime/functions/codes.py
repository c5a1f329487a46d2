"""Extraction of creative identification codes from client-entered fields."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from airtime.functions import ColumnOrName, as_column
from airtime.functions.text import or_empty, strip
from airtime.functions.times import parse_duration_seconds


@dataclass(frozen=True)
class CodeRule:
    """Extraction rule for one code: try the attribute fields in order, then a description slice.

    Slices are (1-based start, length). `media_slice` applies to descriptions that start with a
    media prefix, and `other_slice` to all others.
    """

    name: str
    fields: tuple[str, ...]
    media_slice: tuple[int, int]
    other_slice: tuple[int, int]


# The fallback fields of each code and its position in the two agency description layouts.
CODE_RULES = (
    CodeRule(
        "product_code",
        ("product_code", "product_name", "donovan_agency_product_code"),
        media_slice=(7, 4),
        other_slice=(27, 4),
    ),
    CodeRule(
        "isci", ("isci", "project_name"), media_slice=(19, 20), other_slice=(9, 10)
    ),
    CodeRule(
        "advertiser",
        ("advertiser", "client_code", "donovan_agency_advertiser_code"),
        media_slice=(3, 4),
        other_slice=(23, 4),
    ),
)
MEDIA_PREFIXES = ("TV", "RA")
MAX_UNCODED_DESCRIPTION_LENGTH = 10


def derive_code(attributes: ColumnOrName, rule: CodeRule) -> Column:
    """Extract a code from an attributes struct using `rule`. Empty strings count as matches."""
    attributes = as_column(attributes)
    description = attributes["description"]
    raw_code = F.when(
        description.substr(1, 2).isin(*MEDIA_PREFIXES),
        description.substr(*rule.media_slice),
    ).otherwise(description.substr(*rule.other_slice))
    description_code = F.when(
        F.length(description) > MAX_UNCODED_DESCRIPTION_LENGTH, strip(raw_code)
    )
    return F.coalesce(*(attributes[field] for field in rule.fields), description_code)


def build_campaign_key(
    advertiser: ColumnOrName, product: ColumnOrName, campaign: ColumnOrName
) -> Column:
    """Build `advertiser-product-campaign` with underscores for spaces and null parts left empty."""
    parts = (or_empty(strip(part)) for part in (advertiser, product, campaign))
    return F.replace(F.concat_ws("-", *parts), F.lit(" "), F.lit("_"))


def length_in_seconds(length: ColumnOrName) -> Column:
    """Parse a creative's user-entered length into seconds, defaulting to 0 if it is invalid."""
    return F.coalesce(parse_duration_seconds(length), F.lit(0))


def id_bucket(identifier: ColumnOrName, bucket_size: int = 1000) -> Column:
    """Return the 1-based bucket of `identifier`, with `bucket_size` consecutive IDs per bucket."""
    bucket_index = F.call_function(
        "div", F.greatest(identifier, F.lit(1)) - 1, F.lit(bucket_size)
    )
    return bucket_index + 1
