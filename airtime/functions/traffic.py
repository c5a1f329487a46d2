"""Click ID extraction and traffic source classification for site visits."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from airtime.functions import ColumnOrName, as_column
from airtime.functions.text import or_empty, strip
from airtime.functions.urls import substring_after

# Click ID parameters in priority order.
TRACKING_PARAMETERS = (
    "gclid gad_source gbraid wbraid dclid fbclid fbc fbp msclkid msadid mstokid ttduid bwid "
    "twclid li_fat_id snapcid ttclid pinterest_sclcid uid uid2 uid3"
).split()

# Click ID parameters by ad network.
PAID_NETWORKS = {
    "google": ("gclid", "gad_source", "gbraid", "wbraid", "dclid"),
    "facebook": ("fbclid", "fbc", "fbp"),
    "microsoft": ("msclkid", "msadid", "mstokid"),
    "thetradedesk": ("ttduid",),
    "amazon": ("amzclid",),
    "ott": ("bwid",),
    "real-time-decision": ("rtd_cid",),
    "affiliate": ("aff_id",),
    "linkedin": ("li_fat_id",),
    "snapchat": ("snapcid",),
    "pinterest": ("pinterest_sclcid",),
    "twitter": ("twclid",),
    "tiktok": ("ttclid",),
}

# Well-known referring domains by category, in matching order.
_REFERRING_DOMAINS = {
    "social": (
        "facebook.com meta.com instagram.com linkedin.com twitter.com tiktok.com snapchat.com "
        "pinterest.com reddit.com tumblr.com quora.com"
    ),
    "search": "google.com bing.com yahoo.com duckduckgo.com baidu.com yandex.com ask.com",
    "shopping": "amazon.com ebay.com walmart.com target.com bestbuy.com etsy.com shopify.com",
    "video": "youtube.com vimeo.com dailymotion.com twitch.tv",
}


@dataclass(frozen=True)
class Platform:
    """A referring site with its reporting name, domain to match and category (`kind`)."""

    name: str
    domain: str
    kind: str


PLATFORMS = tuple(
    Platform(domain.partition(".")[0], domain, kind)
    for kind, domains in _REFERRING_DOMAINS.items()
    for domain in domains.split()
)


def get_platforms(suffix: str | None) -> tuple[Platform, ...]:
    """Return the known platforms with `<name>.<suffix>` domains, or their real domains if None."""
    if suffix is None:
        return PLATFORMS
    return tuple(
        replace(platform, domain=f"{platform.name}.{suffix}") for platform in PLATFORMS
    )


def extract_raw_query(url: ColumnOrName) -> Column:
    """Return the raw query and fragment prefixed with `&`, or null if the URL is null or empty."""
    return F.when(
        as_column(url) != "", F.concat(F.lit("&"), or_empty(substring_after(url, "?")))
    )


def tracking_type(
    raw_query: ColumnOrName, fallback_columns: Mapping[str, ColumnOrName]
) -> Column:
    """Return the name of a visit's highest-priority click ID parameter.

    Each parameter is looked up in `raw_query` (from `extract_raw_query`) and then in its column in
    `fallback_columns`, if it has one. Returns null for a visit without a URL.
    """
    raw_query = as_column(raw_query)
    candidates = []
    for name in TRACKING_PARAMETERS:
        is_present = raw_query.contains(f"&{name}=")
        if name in fallback_columns:
            is_present |= as_column(fallback_columns[name]) != ""
        candidates.append(F.when(is_present, name))
    return F.when(raw_query.isNotNull(), F.coalesce(*candidates))


def tracking_id(
    raw_query: ColumnOrName,
    click_id_type: ColumnOrName,
    fallback_columns: Mapping[str, ColumnOrName],
) -> Column:
    """Return the undecoded value of the click ID parameter selected by `tracking_type`."""
    prefix = F.concat(F.lit("&"), click_id_type, F.lit("="))
    position = F.position(prefix, raw_query)
    remainder = F.substr(raw_query, position + F.length(prefix))
    url_value = F.when(position > 0, F.substring_index(remainder, "&", 1))
    fallback_values = (
        F.when(as_column(click_id_type) == name, as_column(column))
        for name, column in fallback_columns.items()
    )
    return F.coalesce(url_value, *fallback_values)


def classify_traffic_source(
    referrer: ColumnOrName,
    domain: ColumnOrName,
    url: ColumnOrName,
    click_id_type: ColumnOrName,
    platforms: Sequence[Platform] = PLATFORMS,
) -> Column:
    """Classify a visit's channel from its referrer, referrer base domain, URL and click ID type.

    A visit without a referrer is direct even if it has a click ID. Otherwise the click ID's ad
    network takes precedence, followed by the referring platform. Self-referrals are direct, and
    any other referrer is reported by its domain.
    """
    domain = as_column(domain)
    url = as_column(url)
    click_id_type = as_column(click_id_type)
    paid_labels = {
        name: f"{network}-paid"
        for network, names in PAID_NETWORKS.items()
        for name in names
    }
    paid_label_map = F.map_from_arrays(
        F.lit(list(paid_labels)), F.lit(list(paid_labels.values()))
    )
    return F.coalesce(
        F.when(strip(or_empty(referrer)) == "", "direct"),
        F.try_element_at(paid_label_map, click_id_type),
        _platform_label(domain, click_id_type.isNotNull(), platforms),
        F.when((url != "") & url.contains(domain), "direct"),
        domain,
    )


def _platform_label(
    domain: Column, is_tracked: Column, platforms: Sequence[Platform]
) -> Column:
    """Return the channel label of the first platform that matches `domain`.

    Labels are looked up by index to keep Spark's generated code small enough to compile.
    """
    match_indices = (
        F.when(domain.contains(p.domain), index) for index, p in enumerate(platforms)
    )
    paid_labels = [f"{p.name}-paid" for p in platforms]
    unpaid_labels = [
        p.name + ("-organic" if p.kind == "search" else "") for p in platforms
    ]
    labels = F.when(is_tracked, F.lit(paid_labels)).otherwise(F.lit(unpaid_labels))
    return F.get(labels, F.coalesce(*match_indices, F.lit(-1)))
