"""Tests for issuing, exporting and posting invoices, including reruns of each step."""

import csv
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from airtime.plans.invoicing.currency import invoice_usd_rates
from airtime.plans.invoicing.lines import (
    encoder_invoice_run,
    invoice_totals,
    monthly_invoice_run,
)
from airtime.plans.invoicing.opportunities import (
    OpportunityDefaults,
    OpportunityStore,
    approved_invoice_posting,
    opportunity_export,
)
from airtime.plans.invoicing.register import (
    backfill_links,
    invoice_table,
    register_invoices,
)
from airtime.plans.invoicing.review import review_task_advance
from airtime.plans.invoicing.statements import (
    invoice_statement_export,
    statement_register,
)
from airtime.sources.delivery import deliver_once
from airtime.sources.documents import WITHDRAWAL_NOTICE
from airtime.sources.keyed import UpsertTable
from airtime.sources.lake import LakeTable
from tests.build import make_df, make_priced_line, record
from tests.compare import values
from tests.senders import read_received_records, make_recording_sender


def task(
    task_id: str, invoice_id: str, status: str = "Approve to Bill", **fields: str
) -> dict:
    review_fields = {
        "record_type_id": "invoice_review",
        "invoice_id__c": invoice_id,
        "status": status,
    }
    return record(task_id, "task", **review_fields, **fields)


def read_csv(path: Path) -> list[list[str]]:
    with path.open(newline="", encoding="utf-8") as csv_file:
        return list(csv.reader(csv_file))


def test_invoice_totals_are_clamped_to_min_and_max(spark, source):
    limits = {"min_value": Decimal(100), "max_value": Decimal(120)}
    limits |= {"min_applied_at": "account", "max_applied_at": "account"}
    lines = [
        make_priced_line(amount, str(amount), amount, **limits)
        for amount in (80, 100, 150)
    ]
    totals_df = invoice_totals(spark, source(priced_lines=lines))
    assert values(
        totals_df, "invoice_id", "line_count", "adjustment", "invoice_total"
    ) == [
        ("100", 1, 0, 100),
        ("150", 2, -30, 120),
        ("80", 2, 20, 100),
    ]


def test_monthly_rerun_overwrites_only_selected_month(spark, source, target):
    october_line = make_priced_line(4, "3", billing_month="2024-10")
    lines = [
        make_priced_line(1, "1"),
        make_priced_line(2, "1"),
        make_priced_line(3, "2"),
        october_line,
    ]
    monthly_invoice_run(spark, source(priced_lines=lines), target=target)

    exclusion_fields = {
        "excluded": True,
        "exclusion_details": {"exclusion_type": "goodwill"},
    }
    updated_lines = [
        make_priced_line(2, "1"),
        make_priced_line(3, "2", **exclusion_fields),
        make_priced_line(5, "3", billing_month="2024-10"),
    ]
    source_dir = source(priced_lines=updated_lines)
    issued_df = monthly_invoice_run(spark, source_dir, target=target, months="2024-11")

    assert values(issued_df, "line_id") == [2]
    stored_df = invoice_table(spark, f"{target}/lines").read()
    assert values(stored_df, "invoice_id", "line_no", "line_id") == [
        ("1", 1, 2),
        ("3", 1, 4),
    ]
    exclusions_df = invoice_table(spark, f"{target}/exclusions").read()
    assert values(exclusions_df, "invoice_id", "exclusion_type") == [("2", "goodwill")]


def test_encoder_invoice_run_reports_skipped_invoices(spark, source, target):
    months = {"1": "2024-12", "2": "2025-01", "3": "2024-13"}
    lines = [
        make_priced_line(int(n), n, invoice_kind="encoder", billing_month=m)
        for n, m in months.items()
    ]
    issued_df = encoder_invoice_run(spark, source(priced_lines=lines), target=target)
    assert values(issued_df, "invoice_id") == ["1"]
    skipped_df = LakeTable(spark, f"{target}/skipped").read()
    assert values(skipped_df, "invoice_id", "reason") == [
        ("2", "unfinished month"),
        ("3", "invalid month"),
    ]


def test_statement_export_writes_both_paths_and_overwrites_on_rerun(
    spark, source, target
):
    common_fields = {
        "sfdc_account_name": "Télé/Co",
        "account_manager": "Desk 1",
        "count_detections": 4,
    }
    billed_lines = [
        make_priced_line(1, "7", 5, isci="B", **common_fields),
        make_priced_line(2, "7", 6, isci='A,"x"', **common_fields),
    ]
    excluded_line = make_priced_line(
        3, "7", excluded=True, exclusion_details={"exclusion_type": "goodwill"}
    )
    invoice_statement_export(
        spark, source(priced_lines=[*billed_lines, excluded_line]), target=target
    )

    month_dir = Path(target, "invoices", "2024-11")
    relative_path = "invoice_2024-11_Télé_Co_unknown_7/part-00001.csv"
    main_path = month_dir / "monthly" / relative_path
    manager_path = month_dir / "for_csms" / "Desk_1" / "monthly" / relative_path
    statement = [
        ["Invoice"],
        ["Invoice ID", "Invoice Date", "Account", "Billing Month", "Description"],
        ["7", "2025-01-15", "Télé/Co", "2024-11", ""],
        [],
        ["Summary"],
        ["Item", "Quantity", "Price", "Total", "Currency"],
        ["item 2", "1.0000", "6.0000", "6.0000", "USD"],
        ["item 1", "1.0000", "5.0000", "5.0000", "USD"],
        ["Grand Total", "2.0000", "", "11.0000", "USD"],
        [],
        ["Details"],
        ["Advertiser", "Encoding ID", "ISCI", "Airings"]
        + ["Advertiser Creatives", "Invoice Creatives", "Invoice Airings"],
        ["", "", 'A,"x"', "4", "2", "2", "8"],
        ["", "", "B", "4", "", "", ""],
    ]
    exclusions = [
        [],
        ["Exclusions"],
        [
            "Advertiser Name",
            "Encoding ID",
            "ISCI",
            "Exclusion Type",
            "Exclusion Task ID",
        ],
        ["", "", "", "goodwill", ""],
    ]
    assert read_csv(main_path) == read_csv(manager_path) == statement + exclusions

    invoice_statement_export(spark, source(priced_lines=billed_lines), target=target)
    assert read_csv(main_path) == read_csv(manager_path) == statement
    written_files = sorted(
        str(path.relative_to(target)) for path in Path(target).rglob("*.csv")
    )
    register_df = statement_register(spark, target).read()
    assert values(register_df, "invoice_id", "exclusion_rows", "files") == [
        ("7", 0, written_files)
    ]


def test_statement_export_splits_long_statement_into_part_files(spark, source, target):
    lines = [make_priced_line(n, "7", li_label="Spots", isci=f"S{n}") for n in range(7)]
    source_dir = source(priced_lines=lines)
    counts_df = invoice_statement_export(
        spark, source_dir, target=target, rows_per_file=4
    )
    ((path, detail_count),) = values(counts_df, "main_path", "detail_rows")

    parts = [
        read_csv(Path(target, path, f"part-0000{number}.csv")) for number in (1, 2, 3)
    ]
    creatives = [
        row[2] for part in parts for row in part if len(row) == 7 and row[2] != "ISCI"
    ]
    assert detail_count == 7 and creatives == [f"S{n}" for n in range(7)]


def test_statement_export_rerun_invalidates_stale_files(spark, source, target):
    def make_lines(invoice_id: int, count: int = 1, **columns: object) -> list[dict]:
        return [
            make_priced_line(100 * invoice_id + n, str(invoice_id), **columns)
            for n in range(count)
        ]

    def list_valid_files() -> list[str]:
        paths = Path(target).rglob("*.csv")
        valid_paths = (
            path for path in paths if path.read_bytes() != WITHDRAWAL_NOTICE.encode()
        )
        return sorted(str(path.relative_to(target)) for path in valid_paths)

    october_lines = make_lines(5, billing_month="2024-10", invoice_title="é" * 300)
    initial_lines = [
        *make_lines(1, 8),
        *make_lines(2),
        *make_lines(3, account_manager="Old"),
        *make_lines(4),
        *october_lines,
    ]
    options = {"target": target, "rows_per_file": 4}
    invoice_statement_export(spark, source(priced_lines=initial_lines), **options)
    assert len(list_valid_files()) == 2 * (3 + 4)

    renamed = make_lines(2, invoice_title="New")
    reassigned = make_lines(3, account_manager="New")
    updated_lines = [
        *make_lines(1),
        *renamed,
        *reassigned,
        *make_lines(4, excluded=True),
        *october_lines,
    ]
    invoice_statement_export(
        spark, source(priced_lines=updated_lines), months="2024-11", **options
    )
    register_df = statement_register(spark, target).read()
    assert values(register_df, "invoice_id") == ["1", "2", "3", "5"]
    assert list_valid_files() == sorted(
        name for names in values(register_df, "files") for name in names
    )
    assert len(list_valid_files()) == 2 * 4 and not any(
        "/Old/" in name for name in list_valid_files()
    )


def test_exchange_rate_is_stored_once_per_currency_and_date(spark, source, target):
    source_dir = source(
        priced_lines=[make_priced_line(n, str(n), 14, currency="cad") for n in (1, 2)]
    )
    converted_df = invoice_usd_rates(spark, source_dir, target=target)
    assert values(converted_df, "total_usd") == [pytest.approx(10)] * 2
    invoice_usd_rates(spark, source_dir, target=target, quotes={"CAD": 2.0})
    rates_df = UpsertTable(spark, target, ["currency", "rate_date"]).read()
    assert values(rates_df, "currency", "rate_date", "usd_rate") == [
        ("CAD", date(2024, 11, 30), 1 / 1.4)
    ]


def test_posting_sends_each_record_once_across_retries(spark, source, target, tmp_path):
    lines = [
        make_priced_line(1, "1"),
        make_priced_line(2, "2"),
        make_priced_line(3, "3"),
        make_priced_line(4, "3"),
        make_priced_line(5, "4"),
    ]
    crm_records = [
        task("T1", "1.0"),
        task("T2", "2"),
        task("T3", "3"),
        task("T4", "4", "Not Approved"),
    ]
    store = OpportunityStore(spark, target)

    def run_posting(attempt: str, crm_rows: list[dict], **sender_options) -> list[str]:
        sender = make_recording_sender(tmp_path / attempt, **sender_options)
        source_dir = source(priced_lines=lines, crm_records=crm_rows)
        approved_invoice_posting(spark, source_dir, target=target, sender=sender)
        sent = read_received_records(tmp_path / attempt)
        return sorted(
            fields.get("description") or fields["invoice_id__c"] for fields in sent
        )

    def should_reject(fields: dict) -> bool:
        return (
            fields.get("invoice_id__c") == "2" or fields.get("description") == "item 4"
        )

    assert run_posting("first", crm_records, refuses=should_reject) == [
        "1",
        "3",
        "item 1",
        "item 3",
    ]
    assert values(
        store.tasks.read().filter("status = 'Opportunity Created'"), "id"
    ) == ["T1"]

    crm_records.append(record("OP3", "opportunity", invoice_id__c="3"))
    assert run_posting("second", crm_records) == ["2", "item 2", "item 4"]
    assert run_posting("third", crm_records) == []

    completed_tasks_df = store.tasks.read().filter("status = 'Opportunity Created'")
    assert values(completed_tasks_df, "id") == ["T1", "T2", "T3"]
    id_pairs = values(store.headers.read(), "invoice_id", "opportunity_id")
    assert len({opportunity_id for _, opportunity_id in id_pairs} - {None}) == 3
    assert (
        sorted(set(values(store.lines.read(), "invoice_id", "opportunity_id")))
        == id_pairs
    )


def test_posting_resumes_after_failure_between_header_and_lines(
    spark, source, target, tmp_path, monkeypatch
):
    def fail_on_line_items(outgoing, sender, outcomes):
        if "line_desc" in outgoing.columns:
            raise OSError("stopped")
        return deliver_once(outgoing, sender, outcomes)

    lines = [make_priced_line(1, "1")]
    crm_records = [task("T1", "1")]
    options = {"target": target, "sender": make_recording_sender(tmp_path / "sent")}
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(
            "airtime.plans.invoicing.opportunities.deliver_once", fail_on_line_items
        )
        approved_invoice_posting(
            spark, source(priced_lines=lines, crm_records=crm_records), **options
        )

    crm_records.append(record("OP1", "opportunity", invoice_id__c="1"))
    approved_invoice_posting(
        spark, source(priced_lines=lines, crm_records=crm_records), **options
    )
    sent = sorted(
        fields["object_name"] for fields in read_received_records(tmp_path / "sent")
    )
    assert sent == ["line_item", "opportunity"]


def test_exported_opportunities_are_overwritten_and_links_backfilled(
    spark, source, target
):
    lines = [make_priced_line(n, "7", sfdc_account_id="ACC") for n in (1, 2)]
    opportunity_export(spark, source(priced_lines=lines), target=target)
    defaults = OpportunityDefaults(owner_id="OWNER")
    opportunity_export(
        spark, source(priced_lines=lines[1:]), target=target, defaults=defaults
    )
    store = OpportunityStore(spark, target)
    assert values(store.lines.read(), "line_desc") == ["item 2"]

    for link in ("https://links.example/first", "https://links.example/second"):
        preview_task = task("T", "7.0", account__c="ACC", draft_invoice_preview__c=link)
        opportunity = record("OP", "opportunity", invoice_id__c="07")
        backfill_links(store.headers, make_df("crm_records", preview_task, opportunity))
    assert values(store.headers.read(), "owner_id", "short_link", "opportunity_id") == [
        ("OWNER", "https://links.example/first", "OP")
    ]


def test_register_invoices_upserts_first_row_per_invoice(spark, target):
    register = invoice_table(spark, target)
    register_invoices(
        register,
        make_df("priced_lines", make_priced_line(5, "1"), make_priced_line(6, "2")),
    )
    updated_lines = [
        make_priced_line(2, "1", billing_month="2024-12"),
        make_priced_line(3, "1"),
    ]
    register_invoices(register, make_df("priced_lines", *updated_lines))
    assert values(register.read(), "invoice_id", "billing_month") == [
        ("1", "2024-12"),
        ("2", "2024-11"),
    ]


def test_review_task_advance_persists_statuses(spark, source, target):
    tasks = [
        task("T1", "tbd"),
        task("T2", "2", "NOT APPROVED"),
        task("T3", "3", "Review Invoice"),
    ]
    review_task_advance(spark, source(crm_records=tasks), target=target)
    assert values(UpsertTable(spark, target, ["id"]).read(), "id", "status") == [
        ("T1", "Opportunity Created"),
        ("T2", "Review Invoice - adjustments made"),
        ("T3", "Review Invoice"),
    ]
