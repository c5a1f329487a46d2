"""Builders for small test inputs. Columns omitted from a row default to null."""

from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airtime.functions.times import start_of_day
from airtime.sources.tables import SCHEMAS


def at(iso_timestamp: str, seconds: float = 0) -> datetime:
    """Parse an ISO timestamp as UTC and add `seconds`."""
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC) + timedelta(
        seconds=seconds
    )


def make_arrow_table(schema: str, rows: Sequence[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table from dicts or tuples. `schema` is a DDL string or a raw table name."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    row_dicts = [
        dict(zip(arrow_schema.names, r)) if isinstance(r, tuple) else r for r in rows
    ]
    unknown_columns = {name for row in row_dicts for name in row} - set(
        arrow_schema.names
    )
    assert not unknown_columns, f"no such columns: {unknown_columns}"
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def make_df(schema: str, *rows: Mapping | tuple) -> DataFrame:
    """Create a DataFrame in the active session using `make_arrow_table`."""
    return SparkSession.active().createDataFrame(make_arrow_table(schema, rows))


def write_parquet_file(path: Path, table_name: str, rows: Sequence[Mapping]) -> None:
    """Write rows of a raw table to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table_name, rows), path)


def write_tables(output_dir: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    """Write all raw tables. The calendar defaults to `make_calendar()` and the others to empty."""
    tables = {"broadcast_weeks": make_calendar(), **tables}
    for name in SCHEMAS:
        write_parquet_file(output_dir / f"{name}.parquet", name, tables.get(name, ()))
    return str(output_dir)


def make_calendar() -> list[dict]:
    """Build 60 Monday-to-Sunday weeks from 2024-01-01, each assigned to its Sunday's month."""
    weeks = []
    for i in range(60):
        monday = date(2024, 1, 1) + timedelta(weeks=i)
        sunday = monday + timedelta(days=6)
        weeks.append(
            {
                "bcw_id": f"w{i:02d}",
                "bcw_index": Decimal(f"{sunday:%G.%V}"),
                "bcm_index": Decimal(f"{sunday:%Y.%m}"),
                "bcw_start_date": monday,
                "bcw_end_date": sunday,
                "bcw_start_datetime_match": start_of_day(monday),
                "bcw_end_datetime_match": start_of_day(monday + timedelta(weeks=1)),
            }
        )
    return weeks


def make_encoding(encoding_id: int, audit_id: str = "a", **columns: object) -> dict:
    """Build an encoding row, defaulting to an encoded ad with format 1."""
    encoded_at = at("2024-06-01")
    defaults = {
        "format_id": 1,
        "status": "encoded",
        "encoded_timestamp": encoded_at,
        "last_updated": encoded_at,
    }
    return {
        "encoding_id": encoding_id,
        "last_audit_id": audit_id,
        **defaults,
        **columns,
    }


def make_detection(
    occurrence_id: int, timestamp: datetime, audit_id: str = "a", **columns: object
) -> dict:
    """Build a detection row, defaulting to a local-origin airing of encoding 1 by broadcaster 1."""
    defaults = {
        "encoding_id": 1,
        "broadcaster_id": 1,
        "origin": "L",
        "last_audit_id": audit_id,
    }
    return {
        "occurrence_id": occurrence_id,
        "date_time": timestamp,
        **defaults,
        **columns,
    }


def report(session_id: str, timestamp: datetime, **columns: object) -> dict:
    """A direct visit from the United States to the site of advertiser `ADV`."""
    defaults = {
        "sfdc_advertiser_id": "ADV",
        "neustar_country": "us",
        "calculated_source": "direct",
    }
    return {
        "activity_session_id": session_id,
        "created_time": timestamp,
        **defaults,
        **columns,
    }


def record(record_id: str, object_name: str, **fields: object) -> dict:
    """Build a CRM record."""
    return {"id": record_id, "object_name": object_name, **fields}


def make_priced_line(
    line_id: int, invoice_id: str, total: int = 10, **columns: object
) -> dict:
    """Build a line item, defaulting to one unit on a monthly invoice for November 2024."""
    amounts = {
        "li_quantity": Decimal(1),
        "li_price": Decimal(total),
        "li_total": Decimal(total),
    }
    defaults = {
        "invoice_kind": "monthly",
        "billing_month": "2024-11",
        "li_label": f"item {line_id}",
    }
    return {
        "line_id": line_id,
        "invoice_id": invoice_id,
        **defaults,
        **amounts,
        **columns,
    }


def make_single_advertiser_tables(length: str = "30") -> dict[str, list[dict]]:
    """Build tables for `ADV`'s encoding 1. Broadcaster 1 is national; 2 is local to market 501."""
    flags = dict.fromkeys(
        ("format_deleted", "customer_deleted", "profile_deleted"), False
    )
    match_rule = {
        "match_type__c": "encoding_format",
        "format_id__c": 1,
        "related_rate_card__c": "CARD",
    }
    return {
        "encodings": [make_encoding(1, attributes={"length": length, "isci": "SPOT1"})],
        "formats": [{"format_id": 1, "customer_id": 7, **flags}],
        "channels": [
            {
                "channel_id": 1,
                "broadcaster_id": 1,
                "dma_name": "National",
                "neustar_id": 800001,
            },
            {
                "channel_id": 2,
                "broadcaster_id": 2,
                "dma_name": "Hometown",
                "neustar_id": 501,
            },
        ],
        "crm_records": [
            record("ACC", "account", name="Account"),
            record("CUS", "customer", customer_id__c=7, account__c="ACC"),
            record("ADV", "advertiser", account__c="ACC", **match_rule),
        ],
    }
