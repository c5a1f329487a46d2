"""Generate raw tables from small value pools so that ties, nulls and edge cases are common.

All data is synthetic, and many strings are deliberately malformed. The tables satisfy only the
guarantees of the real data: key constraints hold, and duplicate writes are exact copies.
"""

import random
from collections.abc import Sequence
from datetime import date, timedelta
from decimal import Decimal

from airtime.plans.catalogue.advertisers import MATCH_TIERS
from tests.build import at, make_calendar, record

NAN = float("nan")
ACCOUNTS = ["ACC000000001", "ACC000000002", "ACC3", "nobody"]
ADVERTISERS = [f"advertiser{i:03d}" for i in range(12)]
CODES = ["AB", "ab", " AB", "", "CD\N{NO-BREAK SPACE}", "1:1:", "None"]
CLICK_IDS = [*(f"click{i}" for i in range(40)), "", "None", "None"]
COUNTRIES = ["us", "us", "us", "ca", "US", "de"]
INVOICES = ["1", "2", "3", "4", "007", "7", "70", "0", "12345678901234567890123", "tbd"]
NAMES = [
    "Ann & Co.",
    'say "hi"/\\',
    "",
    "Télé 東京 ²",
    "zz",
    "\N{ROCKET}",
    "\N{FULLWIDTH TILDE}",
]
ZIPS = ["10001", "10002", "k1a 0b1", "K1A0B1", " 10001", "", "99999", "501"]
AMOUNTS = [Decimal(text) for text in ("0", "1", "2.5", "-40", "100.0001", "900")]
DAYS = [date(2024, 10, 17), date(2024, 10, 18), date(2024, 10, 31), date(2024, 11, 30)]

# Timestamps around day, week, month and year boundaries, plus one very old and one pre-epoch value.
ANCHOR_DATES = "2024-10-18 2024-11-01 2024-11-04 2024-11-25 2024-12-01 2024-12-30 2025-01-15".split()
OFFSET_SECONDS = [
    -600,
    -330,
    -0.000001,
    0,
    0,
    0.5,
    1,
    29,
    299,
    300,
    330,
    331,
    600,
    601,
    40_000,
]
TIMESTAMPS = [at(day, offset) for day in ANCHOR_DATES for offset in OFFSET_SECONDS]
TIMESTAMPS += [at("2005-03-01"), at("1969-12-31 23:59:58.5")]
UPDATE_TIMESTAMPS = [
    at("2024-11-01"),
    at("2024-12-01"),
    at("2024-12-01", 0.0015),
    at("1985-01-01"),
]

URLS = [
    "https://shop.example/?gclid=1&fbclid=2",
    "https://shop.example/?fbclid=&uid=5#frag&gclid=9",
    "https://shop.example/a?x=1?uid2=3&uid3=a=b",
    "https://shop.example/?q=&query=a+b&utm_source=x&utm_source=y&ref=100%",
    "shop.example?%75tm%5Fterm=%E2%82%AC%ff&cid&pid==&GCLID=1",
    "https://own.example/#?utm_medium=hidden",
    "?msclkid=%zz&ttclid=\n",
    "",
]
REFERRERS = [
    "https://www.google.example/search",
    "https://m.facebook.example",
    "task.example/path",
    "HTTPS://WWW.BING.EXAMPLE/",
    "https://a.b.own.example:80/x",
    "https://own.example//youtube.example/",
    "https://shop.example/",
    "file:///etsy.example",
    "https://",
    " \t\N{EM SPACE}",
    "",
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate shuffled rows for every raw table, keyed by table name."""
    draw = _RowSampler(seed)
    generators = {
        "encodings": _generate_encodings,
        "formats": _generate_formats,
        "detections": _generate_detections,
        "channels": _generate_channels,
        "geos": _generate_geos,
        "broadcast_weeks": _generate_weeks,
        "web_sessions": _generate_sessions,
        "pageviews": _generate_pageviews,
        "ad_reports": _generate_ad_reports,
        "phone_calls": _generate_calls,
        "priced_lines": _generate_priced_lines,
        "crm_records": _generate_crm_records,
        "shows": _generate_shows,
        "encoder_groups": _generate_encoder_groups,
        "encoders": _generate_encoders,
        "crm_extra_records": _generate_crm_extra_records,
    }
    tables = {name: generate(draw) for name, generate in generators.items()}
    for rows in tables.values():
        draw.shuffle(rows)
    return tables


class _RowSampler(random.Random):
    def row(self, null_rate: float = 0.1, **pools: Sequence) -> dict:
        return {
            name: None if self.random() < null_rate else self.choice(pool)
            for name, pool in pools.items()
        }

    def with_copies(self, rows: list[dict]) -> list[dict]:
        return rows + self.choices(rows, k=len(rows) // 5)


def _generate_encodings(draw: _RowSampler) -> list[dict]:
    code_fields = (
        "isci project_name product_code product_name donovan_agency_product_code advertiser "
        "client_code donovan_agency_advertiser_code campaign"
    ).split()
    descriptions = [
        "TVAB  CD\t --------SPOT0001",
        "RA\N{ROCKET}B  AB  ",
        "tv345678 ISCI 1   9012AB  CD  ",
        "ten chars!",
        "eleven char",
    ]
    lengths = "30 0:15 0 1:00 28:30 99:99:99 999999:0:0 :30 30\n 1234567".split(" ")

    def sample_attributes() -> dict:
        return draw.row(0.7, **dict.fromkeys(code_fields, CODES)) | draw.row(
            description=descriptions, length=lengths, media_type=["Radio", "None", ""]
        )

    versions = [
        {"encoding_id": draw.randint(1, 30), "last_audit_id": f"audit{i}"}
        | draw.row(
            format_id=[0, -5, 1, 1, 2, 2, 3, 4, 1000, 1001],
            encoder_group_id=[1, 2],
            encoder_id=[1, 2, 3],
            status=["encoded"] * 5 + ["Encoded ", "failed"],
            encoded_timestamp=TIMESTAMPS,
            detection_end_date=TIMESTAMPS,
            attributes=[sample_attributes()],
            aeis_ids=[[], [None], [9, None, 3]],
            last_updated=UPDATE_TIMESTAMPS,
        )
        | draw.row(0.4, clone_of=range(1, 34))
        for i in range(70)
    ]
    return draw.with_copies(versions)


def _generate_formats(draw: _RowSampler) -> list[dict]:
    def sample_field() -> dict:
        names = [*NAMES, "tab\t"]
        return draw.row(
            0.3, field_name=names, is_required=[True, False], max_length=[-1, 80]
        )

    rows = []
    for format_id in [*range(1, 25), 1001]:
        row = {"format_id": format_id} | draw.row(
            customer_id=range(1, 9),
            profile_id=range(1, 15),
            profile_attributes=[
                [],
                [sample_field()],
                [sample_field(), None, sample_field()],
            ],
        )
        for entity in ("format", "customer", "profile"):
            fields = draw.row(
                name=NAMES, deleted=[False] * 4 + [True], last_updated=UPDATE_TIMESTAMPS
            )
            row |= {f"{entity}_{name}": value for name, value in fields.items()}
        rows.append(row)

    # Make two referenced formats billable, and assign another to a customer missing from the CRM.
    not_deleted = {
        f"{entity}_deleted": False for entity in ("format", "customer", "profile")
    }
    rows[0] |= {"customer_id": 1, **not_deleted}
    rows[1] |= {"customer_id": 1, **not_deleted}
    rows[3] |= {"customer_id": 99, "profile_id": 1}
    return rows


def _generate_detections(draw: _RowSampler) -> list[dict]:
    versions = [
        {"last_audit_id": f"audit{i}"}
        | draw.row(0, occurrence_id=range(900), date_time=TIMESTAMPS)
        | draw.row(
            encoding_id=range(1, 33),
            broadcaster_id=range(1, 12),
            cost=AMOUNTS,
            tv_show_id=[1, 2],
            origin="LLLLLLNl",
            group_occurrence_id=[1],
        )
        for i in range(900)
    ]
    return draw.with_copies(versions)


def _generate_channels(draw: _RowSampler) -> list[dict]:
    return [
        {"channel_id": channel_id}
        | draw.row(
            broadcaster_id=range(1, 11),
            affiliate=NAMES,
            callsign=CODES,
            dma_id=["M1", "M2", "unknown"],
            dma_name=["National", "National Cable", "Town"] * 3
            + ["DISH", "DIRECTV", "dish"],
            neustar_id=[501, 502, 999, 800000, 800001, 800001],
            dma_rank=[1, 2],
        )
        for channel_id in range(25)
    ]


def _generate_geos(draw: _RowSampler) -> list[dict]:
    geo_types = dict.fromkeys(["10001", "10002", "K1A0B1", ""], "zip")
    geo_types |= dict.fromkeys(["501", "502", "503", "504", "808080"], "dma")
    return [
        {"geo_location": location, "geo_type": geo_type}
        | draw.row(
            geo_latitude=[1.5, 1.5, 2.5, 2.5, NAN],
            geo_longitude=[-3.0],
            geo_city=["Ash", "Elm"],
            geo_state=["North", "north"],
            geo_country=["United States", "Canada"] * 3 + ["Elsewhere"],
            geo_neustar_id=[501, 502, 808080],
        )
        for location, geo_type in geo_types.items()
    ]


def _generate_weeks(draw: _RowSampler) -> list[dict]:
    """Return the default calendar with a gap, a duplicate week and an overlap starting at noon."""
    weeks = [
        week for week in make_calendar() if week["bcw_start_date"] != date(2024, 12, 23)
    ]
    duplicate = next(
        week for week in weeks if week["bcw_start_date"] == date(2024, 11, 25)
    )
    overlapping = {
        **draw.choice(weeks),
        "bcw_id": "a",
        "bcw_start_date": date(2024, 10, 31),
        "bcw_start_datetime_match": at("2024-10-31 12:00"),
        "bcw_end_datetime_match": at("2024-11-04 00:05"),
    }
    return [
        *weeks,
        {**duplicate, "bcw_id": "x", "bcm_index": Decimal("2024.11")},
        overlapping,
    ]


def _generate_sessions(draw: _RowSampler) -> list[dict]:
    def sample_fields() -> dict:
        return draw.row(
            sfdc_advertiser_id=ADVERTISERS,
            calculated_source=[
                "direct",
                "bing",
                "google-ppc",
                "Bing",
                "unknown",
                "a/b",
            ],
            url=URLS,
            ip_address=["192.0.2.1", "192.0.2.2"],
            zip_code=ZIPS,
            neustar_dma_id=[501, 502, 800000, 808080],
            neustar_country=COUNTRIES,
            neustar_state=["ny"],
            lat=[1.0, NAN],
            device_type=["phone", "unknown"],
            is_bot=[True, False],
        ) | draw.row(0.6, gclid=CLICK_IDS)

    ids = [f"s{i}" for i in range(900)]
    reports = [
        draw.row(0, activity_session_id=ids, created_time=TIMESTAMPS) | sample_fields()
        for _ in ids
    ]
    timestamp_ties = [
        row | dict([draw.choice(list(sample_fields().items()))])
        for row in reports[:300]
    ]
    return draw.with_copies(reports + timestamp_ties)


def _generate_pageviews(draw: _RowSampler) -> list[dict]:
    views = [
        {"view_time": draw.choice(TIMESTAMPS)}
        | draw.row(
            activity_session_id=[f"s{i}" for i in range(950)],
            referrer=REFERRERS,
            ip_address=["192.0.2.1"] * 40 + [f"192.0.2.{i}" for i in range(200)] + [""],
            zip_code=ZIPS,
            neustar_country=COUNTRIES,
            neustar_state=["ny", "on", "all", ""],
        )
        for _ in range(1200)
    ]
    timestamp_ties = [
        row | draw.row(referrer=REFERRERS, zip_code=ZIPS) for row in views[:300]
    ]
    return draw.with_copies(views + timestamp_ties)


def _generate_ad_reports(draw: _RowSampler) -> list[dict]:
    resources = ["group~1", "group~1", "group~2~x", "~", "none"]
    rows = [
        draw.row(
            0,
            report_type=["click", "keyword", "query", "Click"],
            customer_id=[1, 1, 2, 3],
            campaign_id=[1],
            segments_date=DAYS,
        )
        | draw.row(
            ad_group_id=[1],
            segments_ad_network_type=["SEARCH"],
            segments_click_type=["URL", "CALL"],
            segments_device=["MOBILE"],
            click_view_gclid=CLICK_IDS,
            click_view_keyword=resources,
            click_view_ad_group_ad=resources,
            click_view_location_of_presence_city=["geo/1", "geo/2/3", "geo"],
            click_view_location_of_presence_metro=["geo/4", "geo/5"],
            ad_group_criterion_criterion_id=["1", "2", ""],
            metrics_average_cpc=[0.0, 1_500_000.0, NAN],
            metrics_ctr=[0.1, 0.2, NAN],
            metrics_impressions=[1, 2],
            metrics_active_view_impressions=[0, 1],
            segments_keyword_ad_group_criterion=resources,
            search_term=NAMES,
        )
        for _ in range(600)
    ]
    return draw.with_copies(rows)


def _generate_calls(draw: _RowSampler) -> list[dict]:
    timestamp_strings = [
        "2024-11-27",
        " 2024-11-27T08:15:59.999999999-05:30\n",
        "2024-11-27 08:15:00Z",
        "1969-12-31 23:59:59.5",
        "2024-02-30",
        "2024-11-27T24:00:00",
        "2024-11-27T08:15",
        "None",
    ]
    numeric_strings = [
        "3",
        "-3.9",
        " 12.50\N{NO-BREAK SPACE}",
        "1e3",
        "+1",
        ".5",
        "9" * 18,
        "9" * 19,
    ]
    numeric_strings += ["NaN"]
    calls = [
        {"call_id": f"call{draw.randint(1, 60)}"}
        | draw.row(
            gclid=CLICK_IDS,
            start_time_utc=[
                at("2025-01-14 23:59:59.9"),
                at("2025-01-15"),
                at("2024-10-31"),
            ],
            duration=[59, 60, 61],
            logged_timestamp=timestamp_strings,
            follow_up_date=timestamp_strings,
            total_calls=numeric_strings,
            lead_value=numeric_strings,
            answered=["1", " 1 ", "0", "true"],
            note=["  two\nlines\t", " None ", ""],
        )
        for _ in range(90)
    ]
    return draw.with_copies(calls)


def _generate_priced_lines(draw: _RowSampler) -> list[dict]:
    ids = INVOICES + [str(i) for i in range(100, 110)]
    exclusion = {"exclusion_type": "test", "exclusion_task_id": None}
    return [
        {"line_id": line_id}
        | draw.row(
            0,
            invoice_id=ids,
            invoice_kind=["encoder", "weekly", "monthly"] * 3 + ["other"],
        )
        | draw.row(
            0.15,
            billing_month=[
                "2024-10",
                "2024-11",
                "2024-11",
                "2024-12",
                "2025-01",
                "2024-13",
                "..",
            ],
            invoice_title=[*NAMES, "long " * 80],
            sfdc_account_id=ACCOUNTS,
            sfdc_account_name=NAMES,
            account_manager=[*NAMES, ".."],
            currency=["usd", "CAD", "eur", "MXN", ""],
            description=["Net 30"],
            sfdc_advertiser_id=ADVERTISERS[:2],
            sfdc_advertiser_name=NAMES[-3:],
            encoding_id=[1, 2],
            isci=CODES[:2],
            li_label=["1", "Spot", "Monthly Minimum Adjustment"],
            li_quantity=AMOUNTS[:2],
            li_price=AMOUNTS,
            li_total=AMOUNTS[2:5],
            min_value=AMOUNTS,
            max_value=AMOUNTS,
            min_applied_at=["account", "account", "advertiser"],
            max_applied_at=["account", "account", "Account"],
            excluded=[False, False, True],
            exclusion_details=[exclusion],
            encoder_id=[1, 2],
            encoder_type=["rack"],
            encoder_device_name=NAMES[-2:],
            encoder_device_location=["east", "west"],
            bcw_index=[Decimal("2024.40"), Decimal("2024.48"), Decimal("2030.01")],
            category_orig=["Cable"],
            affiliate=["A", "B"],
            callsign=["C"],
            spot_estimate=["1"],
            count_detections=[0, 5],
        )
        for line_id in range(700)
    ]


def _generate_crm_records(draw: _RowSampler) -> list[dict]:
    raw_invoice_ids = [
        *INVOICES,
        "7.0",
        "07.00",
        "7.5",
        "7.",
        " 1",
        "0.0",
        "12345678901234567890124",
    ]
    raw_invoice_ids += [str(i) for i in range(100, 108)]
    rate_card_ids = [f"rate_card{i:03d}" for i in range(7)]
    tiers = [
        {"from_quantity": 3, "price": Decimal(2)},
        {"from_quantity": 1, "price": Decimal(4)},
    ]
    malformed_tiers = [
        tiers[0],
        None,
        {"from_quantity": None, "price": Decimal(1)},
        tiers[0],
    ]
    counts = {
        "customer": 20,
        "profile": 12,
        "format": 25,
        "advertiser": 12,
        "rate_card": 6,
    }
    counts |= {"exchange_rate": 10, "purchase_order": 60, "ad_account": 4, "task": 120}
    counts |= {
        "opportunity": 5,
        "product_code": 15,
        "advertiser_code": 15,
        "Account": 1,
    }
    record_keys = [
        (f"{object_name}{i:03d}", object_name)
        for object_name, n in counts.items()
        for i in range(n)
    ]
    record_keys += [(account, "account") for account in ACCOUNTS[:3]]
    billable_customer = record(
        "customer999", "customer", customer_id__c=1, account__c="ACC3"
    )
    return [billable_customer] + [
        {"id": record_id, "object_name": object_name}
        | draw.row(
            name=CODES,
            last_updated__c=UPDATE_TIMESTAMPS,
            account__c=ACCOUNTS + ACCOUNTS[2:3] * 4,
            customer_id__c=range(1, 9),
            profile_id__c=range(1, 15),
            format_id__c=[1, 1, 2, 2, 3, 4, 1001],
            match_type__c=[
                *(tier.match_type for tier in MATCH_TIERS + MATCH_TIERS[-1:] * 3),
                "Clone",
            ],
            related_rate_card__c=[*rate_card_ids, ACCOUNTS[0]],
            enc_product_code__c=CODES,
            enc_advertiser__c=CODES,
            product_code_list__c=['"AB", AB,', "ab,ab,None", ""],
            currency__c=["CAD", "EUR", "MXN", "cad"],
            billing_type__c=["monthly", "weekly", "encoder"],
            rate__c=AMOUNTS,
            tiers__c=[[], tiers, malformed_tiers],
            advertiser__c=ADVERTISERS,
            active_po__c=[True, True, False],
            invoice_id__c=raw_invoice_ids,
            status=[
                "Approve to Bill",
                "APPROVE TO BILL",
                "approve to bill ",
                "Not Approved",
            ],
            record_type_id=["invoice_review", "invoice_review", "general"],
            draft_invoice_preview__c=[
                "https://links.example/1",
                "https://links.example/2",
                "",
            ],
            ad_customer_id__c=[1, 2],
        )
        | draw.row(
            0.4,
            customer__c=["", "customer000"],
            profile__c=["profile000"],
            start_date__c=[*DAYS, DAYS[-1] - timedelta(31)],
            end_date__c=DAYS,
        )
        for record_id, object_name in record_keys
    ]


def _generate_shows(draw: _RowSampler) -> list[dict]:
    flags = ("is_network", "is_cable", "is_spot", "is_canadian", "is_hispanic")
    return [
        {"id": i}
        | draw.row(0.3, show_id=[1, 3], show_name=NAMES, length=[0, 30])
        | draw.row(0.3, **dict.fromkeys(flags, [True, False]))
        for i in range(8)
    ]


def _generate_version_fields(draw: _RowSampler) -> dict:
    return draw.row(
        0.2, deleted=[True, False], last_updated=UPDATE_TIMESTAMPS, last_audit_id="ab"
    )


def _generate_encoder_groups(draw: _RowSampler) -> list[dict]:
    return [
        {"encoder_group_id": i}
        | draw.row(0.2, encoder_group_name=NAMES)
        | _generate_version_fields(draw)
        for i in range(2, 20)
    ]


def _generate_encoders(draw: _RowSampler) -> list[dict]:
    return [
        {"encoder_id": i}
        | draw.row(
            0.2, encoder_name=NAMES[:3], encoder_group_id=[1, 2], encoder_type=["rack"]
        )
        | _generate_version_fields(draw)
        for i in range(2, 30)
    ]


def _generate_crm_extra_records(draw: _RowSampler) -> list[dict]:
    categories = ("cable", "spot", "canadian", "network", "hispanic")
    return [
        {
            "id": i,
            "object_name": draw.choice(["encoder", "encoder_group", "rate_card_terms"]),
        }
        | draw.row(
            name=NAMES,
            last_updated__c=UPDATE_TIMESTAMPS,
            encoder_group_id__c=range(22),
            encoder_id__c=range(32),
            sfdc_rate_card_id=[f"rate_card{card:03d}" for card in range(1, 8)],
            sfdc_product_code=CODES,
            min_applied_at=["account", "advertiser"],
            max_applied_at=["account", "advertiser"],
        )
        | draw.row(0.5, min_value=AMOUNTS, max_value=AMOUNTS)
        | draw.row(
            0.4, **{f"weekly_{category}_rate": AMOUNTS for category in categories}
        )
        for i in range(80)
    ]
