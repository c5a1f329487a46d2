"""Tests for the billing archive, billing master, pricing and month-end close."""

from collections import Counter, defaultdict
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from functools import partial

import pytest

from airtime.plans.airings.lake import detections_lake_load
from airtime.plans.billing.archive import billing_archive_load
from airtime.plans.billing.close import Stages, close_billing
from airtime.plans.billing.full_close import FullStageFlags, close_books
from airtime.plans.billing.master import billing_master_build
from airtime.plans.billing.pricing import rate_card_invoice_totals, rate_card_pricing
from airtime.plans.billing.usage import billable_usage, invoice_usage_audit
from airtime.plans.catalogue.lake import encodings_lake_load
from airtime.plans.definitions import load_sql_definition
from airtime.plans.invoicing.lines import invoice_totals
from airtime.plans.invoicing.opportunities import OpportunityStore, opportunity_export
from airtime.plans.invoicing.usage import InvoicePolicy
from airtime.sources.lake import LakeTable
from tests.build import (
    at,
    make_detection,
    make_encoding,
    make_df,
    make_single_advertiser_tables,
    make_priced_line,
    record,
)
from tests.compare import assert_same_rows, query, records, values
from tests.senders import read_received_records, make_recording_sender

OCTOBER = at("2024-10-10")
NOVEMBER = at("2024-11-10")


def test_archive_load_writes_gross_summary_and_working_table(spark, awkward, target):
    billing_archive_load(spark, awkward, target=target)
    summary_df = LakeTable(spark, f"{target}/gross_summary").read()
    assert_same_rows(
        records(summary_df),
        query(awkward, load_sql_definition("gross_detection_summary")),
    )
    working_df = LakeTable(spark, f"{target}/working").read()
    assert set(values(working_df, "bcm_index")) == {Decimal("2024.11")}


def test_reloading_month_without_airings_clears_its_partition(spark, source, target):
    detections = [make_detection(1, OCTOBER), make_detection(2, NOVEMBER)]
    source_dir = source(**make_single_advertiser_tables(), detections=detections)
    billing_archive_load(spark, source_dir, target=target, restate=())
    no_detections_dir = source(**make_single_advertiser_tables())
    archive_df = billing_archive_load(
        spark, no_detections_dir, target=target, months=["2024.10"]
    )
    assert values(archive_df, "occurrence_id") == [2]
    summary_df = LakeTable(spark, f"{target}/gross_summary").read()
    assert values(summary_df, "bcm_index") == [Decimal("2024.11")]


@pytest.mark.parametrize("whole", [True, False], ids=["all months", "new month"])
@pytest.mark.parametrize(
    "job", [billing_archive_load, billing_master_build, detections_lake_load]
)
def test_airing_moved_to_another_month_is_not_duplicated(
    spark, source, target, job, whole
):
    original = make_detection(1, OCTOBER)
    correction = make_detection(1, NOVEMBER, "b")
    job(
        spark,
        source(**make_single_advertiser_tables(), detections=[original]),
        target=target,
    )
    date_range = {"start": date(2024, 11, 1), "end": date(2024, 12, 1)}
    scope = (
        {}
        if whole
        else date_range if job is detections_lake_load else {"months": ["2024-11"]}
    )
    corrected_dir = source(
        **make_single_advertiser_tables(), detections=[original, correction]
    )
    stored_df = job(spark, corrected_dir, target=target, **scope)
    assert values(stored_df, "occurrence_id", "bcm_index") == [(1, Decimal("2024.11"))]
    if job is billing_archive_load:
        summary_df = LakeTable(spark, f"{target}/gross_summary").read()
        assert values(summary_df, "bcm_index", "gross_detections") == [
            (Decimal("2024.11"), 1)
        ]


def test_billing_master_builds_from_published_lake_tables(spark, source, target):
    input_tables = make_single_advertiser_tables()
    input_tables["encodings"].append(
        make_encoding(2, clone_of=1, encoded_timestamp=NOVEMBER)
    )
    input_tables["crm_records"] += [
        record("CARD", "rate_card", rate__c=Decimal(3)),
        record("PO", "purchase_order", active_po__c=True),
    ]
    source_dir = source(
        **input_tables,
        detections=[make_detection(1, OCTOBER), make_detection(2, NOVEMBER)],
    )
    lake_paths = {"catalogue": f"{target}/catalogue", "airings": f"{target}/airings"}
    encodings_lake_load(spark, source_dir, target=lake_paths["catalogue"])
    detections_lake_load(
        spark,
        source_dir,
        target=lake_paths["airings"],
        catalogue=lake_paths["catalogue"],
    )

    crm_only_dir = source(crm_records=input_tables["crm_records"])
    for _ in range(2):
        master_df = billing_master_build(
            spark, crm_only_dir, target=target, months=["2024-11"], **lake_paths
        )
    assert values(master_df, "occurrence_id", "clone_seq", "unit_rate") == [
        (2, 0, 3),
        (2, 1, 3),
    ]
    encodings_df = LakeTable(spark, f"{target}/encodings").read()
    assert values(encodings_df, "encoding_id", "encoded_month") == [(2, "2024-11")]
    orders_df = LakeTable(spark, f"{target}/purchase_orders").read()
    assert (
        values(orders_df, "record_last_audit_id")
        == values(master_df, "record_last_audit_id")[:1]
    )


def make_rate_card_tables(billing_type: str, **fields: object) -> dict[str, list[dict]]:
    input_tables = make_single_advertiser_tables()
    terms = {"billing_type__c": billing_type, "rate__c": Decimal(5), **fields}
    input_tables["crm_records"].append(record("CARD", "rate_card", **terms))
    return input_tables


def test_tier_pricing_is_graduated_and_feeds_invoice_totals(spark, source, target):
    prices = {6: Decimal(1), 3: Decimal(4), 99: Decimal(0)}
    tiers = [
        {"from_quantity": from_quantity, "price": price}
        for from_quantity, price in prices.items()
    ]
    detections = [make_detection(n, NOVEMBER) for n in range(7)]
    source_dir = source(
        **make_rate_card_tables("monthly", tiers__c=tiers), detections=detections
    )
    lines_df = rate_card_pricing(spark, source_dir, target=target)
    assert lines_df.dtypes == make_df("priced_lines").dtypes
    assert values(
        lines_df, "line_id", "li_label", "li_quantity", "li_price", "li_total"
    ) == [
        (202411_000000_000001, "Detections", 2, 5, 10),
        (202411_000000_000002, "Detections, tier 1", 3, 4, 12),
        (202411_000000_000003, "Detections, tier 2", 2, 1, 2),
    ]
    totals_df = invoice_totals(spark, target)
    assert values(totals_df, "billing_month", "invoice_total") == [("2024-11", 24)]


def test_weekly_airings_are_priced_by_category_and_tier(spark, source):
    shows = [{"id": 1, "show_id": 1, "is_network": True, "is_cable": True}]
    shows.append({"id": 2, "show_id": 2, "is_cable": True})
    detections = [
        make_detection(n, NOVEMBER, tv_show_id=id_)
        for n, id_ in enumerate([2, 1, 1, 1, None, 9])
    ]
    terms = {"sfdc_rate_card_id": "CARD", "sfdc_product_code": "TV"}
    source_dir = source(
        **make_rate_card_tables(
            "weekly", tiers__c=[{"from_quantity": 4, "price": Decimal(4)}]
        ),
        detections=detections,
        shows=shows,
        priced_lines=[
            make_priced_line(1, "1", sfdc_account_id="ACC", account_manager="Desk 1")
        ],
        crm_extra_records=[
            record(
                record_id, "rate_card_terms", weekly_network_rate=Decimal(rate), **terms
            )
            for record_id, rate in [(1, 99), (2, 20)]
        ],
    )
    lines_df = rate_card_pricing(
        spark, source_dir, category_rates={"Cable": Decimal(7)}
    )
    assert values(lines_df, "li_label", "li_quantity", "li_total") == [
        ("Cable", 1, 7),
        ("Network", 2, 40),
        ("Network, tier 1", 1, 16),
        ("Spot, tier 1", 2, 8),
    ]
    assert set(values(lines_df, "sfdc_product_code", "account_manager")) == {
        ("TV", "Desk 1")
    }


def test_export_preserves_one_line_per_device(spark, source, target):
    input_tables = make_rate_card_tables(
        "encoder", tiers__c=[{"from_quantity": 3, "price": Decimal(2)}]
    )
    input_tables["encodings"] = [
        make_encoding(n, encoder_id=id_) for n, id_ in enumerate([None, 1, 1, 2])
    ]
    source_dir = source(**input_tables, encoders=[(1, "Rack"), (2, "Rack")])
    policy = InvoicePolicy(per_device_accounts=["ACC"])
    priced_lines_dir = source(
        priced_lines=records(rate_card_pricing(spark, source_dir, policy=policy))
    )
    opportunity_export(spark, priced_lines_dir, target=target, policy=policy)
    exported_df = OpportunityStore(spark, target).lines.read()
    assert values(exported_df, "line_desc", "quantity", "unit_price") == [
        (" :  :  - Encodes", 1, 5),
        (" : Rack #1 :  - Encodes", 2, Decimal("3.5")),
        (" : Rack #2 :  - Encodes", 1, 2),
    ]
    assert values(
        invoice_totals(spark, priced_lines_dir, policy=policy), "invoice_total"
    ) == [14]


def test_repricing_one_month_preserves_other_months(spark, source, target):
    detections = [make_detection(1, OCTOBER), make_detection(2, NOVEMBER)]
    rate_card_pricing(
        spark,
        source(**make_rate_card_tables("monthly"), detections=detections),
        target=target,
    )
    higher_rate_dir = source(
        **make_rate_card_tables("monthly", rate__c=Decimal(6)), detections=detections
    )
    assert (
        rate_card_pricing(
            spark, higher_rate_dir, target=target, months="2024-11"
        ).count()
        == 1
    )
    totals = values(invoice_totals(spark, target), "billing_month", "invoice_total")
    assert totals == [("2024-10", 5), ("2024-11", 6)]


@pytest.mark.parametrize("tables", ["awkward", "sample"])
def test_rate_card_totals_match_per_unit_reference_pricing(spark, request, tables):
    source = request.getfixturevalue(tables)
    usage_rows = query(
        source,
        f"""
        SELECT u.*, rate__c, tiers__c, COLUMNS('^weekly_')
        FROM ({load_sql_definition("billable_usage")}) u
        JOIN crm_records card ON card.id = u.sfdc_rate_card_id
        LEFT JOIN (
            SELECT * FROM crm_extra_records WHERE object_name = 'rate_card_terms'
            QUALIFY id = max(id) OVER (PARTITION BY sfdc_rate_card_id)
        ) USING (sfdc_rate_card_id)
        ORDER BY bcw_index, li_label, encoder_id NULLS FIRST
        """,
    )

    def round_amount(amount: Decimal) -> Decimal:
        return amount.quantize(Decimal("0.0001"), ROUND_HALF_UP)

    quantities = Counter()
    prices_by_line = defaultdict(list)
    for unit in (row for row in usage_rows for _ in range(row["units"])):
        invoice_key = (
            unit["invoice_kind"],
            unit["billing_month"],
            unit["sfdc_advertiser_id"],
        )
        quantities[invoice_key] += 1
        tiers = (tuple(tier.values()) for tier in unit["tiers__c"] or () if tier)
        sorted_tiers = sorted(tier for tier in tiers if None not in tier)
        base_rate = (
            unit["rate__c"]
            if unit["rate__c"] is not None or not sorted_tiers
            else sorted_tiers[0][1]
        )
        prices = [
            base_rate,
            *(
                price
                for from_quantity, price in sorted_tiers
                if from_quantity <= quantities[invoice_key]
            ),
        ]
        price, category_rate = prices[-1], unit.get(
            f"weekly_{unit['li_label'].lower()}_rate"
        )
        if category_rate is not None:
            price = (
                round_amount(category_rate * price / base_rate)
                if base_rate
                else category_rate
            )
        is_per_device = (
            invoice_key[0] == "encoder" and unit["sfdc_account_id"] == "ACC000000001"
        )
        line_key = (
            unit["encoder_id"]
            if is_per_device
            else (unit["bcw_index"], unit["li_label"], len(prices))
        )
        prices_by_line[invoice_key, line_key].append(price or Decimal(0))
    amounts = Counter()
    for (invoice_key, _), prices in prices_by_line.items():
        amounts[invoice_key] += len(prices) * round_amount(sum(prices) / len(prices))

    totals_df = rate_card_invoice_totals(spark, source).selectExpr(
        *("invoice_kind", "billing_month", "sfdc_advertiser_id"),
        *("total_quantity - int(adjustment <> 0)", "invoice_total - adjustment"),
    )
    due_keys = [key for key in quantities if key[0] != "encoder" or key[1] < "2025"]
    assert due_keys and values(totals_df) == sorted(
        (*key, quantities[key], amounts[key]) for key in due_keys
    )


def test_billable_usage_and_audit_findings(spark, source):
    input_tables = make_rate_card_tables("weekly")
    input_tables["encodings"] = [make_encoding(n) for n in range(1, 7)]
    detections = [make_detection(n, NOVEMBER, encoding_id=n) for n in range(1, 6)]
    detections += [make_detection(8, NOVEMBER), make_detection(9, OCTOBER)]
    lines = [
        make_priced_line(1, "A", encoding_id=1),
        make_priced_line(2, "A", encoding_id=1),
    ]
    lines += [
        make_priced_line(3, "A", encoding_id=2),
        make_priced_line(4, "B", encoding_id=2),
    ]
    lines += [
        make_priced_line(5, "A", encoding_id=3, excluded=True),
        make_priced_line(7, "A", encoding_id=6),
    ]
    lines += [make_priced_line(6, "A", encoding_id=4, li_quantity=None)]
    source_dir = source(**input_tables, detections=detections, priced_lines=lines)
    usage_df = billable_usage(spark, source_dir, months="2024-11").filter(
        "encoding_id = 1"
    )
    assert values(usage_df, "li_label", "bcw_index", "units") == [
        ("Spot", Decimal("2024.45"), 2)
    ]
    audit_df = invoice_usage_audit(spark, source_dir, months="2024-11")
    assert values(audit_df, "encoding_id", "airings", "finding") == [
        (1, 2, "billed"),
        (2, 1, "billed_repeatedly"),
        (3, 1, "excluded"),
        (4, 1, "unpriced"),
        (5, 1, "unbilled"),
        (6, 0, "not_aired"),
    ]


def test_full_close_sends_each_record_once_across_reruns(
    spark, source, target, tmp_path
):
    def make_review_task(invoice_id: str, status: str) -> dict:
        review_fields = {"record_type_id": "invoice_review", "status": status}
        return record(
            f"T{invoice_id}", "task", invoice_id__c=invoice_id, **review_fields
        )

    lines = [
        make_priced_line(n, str(n), isci="A", count_detections=n) for n in (1, 2, 3, 4)
    ]
    lines[0]["account_manager"] = "Desk 1"
    lines.append(make_priced_line(5, "5", billing_month="2024-10"))
    tasks = [
        make_review_task("2", "Not Approved"),
        *(make_review_task(id_, "Approve to Bill") for id_ in "345"),
    ]
    source_dir = source(priced_lines=lines, crm_records=tasks)
    sender = make_recording_sender(
        tmp_path / "sent", lambda f: f.get("description") == "item 4"
    )
    disabled_prep_stages = dict.fromkeys(list(vars(FullStageFlags()))[:8], False)
    options = {
        "months": ["2024-11"],
        "sender": sender,
        "stages": FullStageFlags(**disabled_prep_stages),
    }
    run_close = partial(close_books, spark, source_dir, target=target, **options)

    assert run_close(stop_after="invoice_statement_export").isEmpty()
    checked_columns = (
        "invoice_id",
        "task_owner",
        "task_status",
        "invoice_detections",
        "posted_lines",
    )
    for _ in range(2):
        assert values(run_close(), *checked_columns) == [
            ("1", "Desk 1", "Review Invoice", 1, 0),
            ("2", "unknown", "Review Invoice - adjustments made", 2, 0),
            ("3", "unknown", "Opportunity Created", 3, 1),
            ("4", "unknown", "Approve to Bill", 4, 0),
        ]
    sent_records = read_received_records(tmp_path / "sent")
    assert Counter(f["object_name"] for f in sent_records) == {
        "task": 6,
        "opportunity": 2,
        "line_item": 1,
    }
    statement_url = "https://statements.example/invoices/2024-11/monthly/invoice_2024-11_unknown_unknown_3"
    assert sorted(
        f["object_name"] for f in sent_records if statement_url in f.values()
    ) == ["opportunity", "task"]


def test_close_respects_stage_flags_and_validates_months(spark, source, target):
    only_monthly = Stages(
        **dict.fromkeys(vars(Stages()), False) | {"monthly_invoice_run": True}
    )
    source_dir = source(
        priced_lines=[
            make_priced_line(1, "1"),
            make_priced_line(2, "2", billing_month="2024-10"),
        ]
    )
    log_df = close_billing(
        spark, source_dir, target=target, months=["2024-11"], stages=only_monthly
    )
    assert values(log_df) == [(6, "monthly_invoice_run", 1, 1)]
    with pytest.raises(ValueError, match="2024-13"):
        close_billing(spark, source_dir, target=target, months=["2024-13"])
