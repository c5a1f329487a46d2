"""The raw tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from airtime.sources import files
from airtime.sources.schema_files import read_schema_file

SCHEMAS = {
    "encodings": """
        encoding_id bigint, format_id bigint, encoder_group_id bigint, encoder_id bigint,
        clone_of bigint, status string, encoded_timestamp timestamp, detection_end_date timestamp,
        attributes struct<
            isci: string, project_name: string, product_code: string, product_name: string,
            donovan_agency_product_code: string, advertiser: string, client_code: string,
            donovan_agency_advertiser_code: string, description: string, campaign: string,
            length: string, media_type: string, spot_estimate: string, cable_estimate: string
        >,
        aeis_ids array<bigint>, last_updated timestamp, last_audit_id string
    """,
    "formats": """
        format_id bigint, format_name string, report_breakup bigint, format_deleted boolean,
        format_last_updated timestamp, customer_id bigint, customer_name string,
        customer_deleted boolean, customer_last_updated timestamp, profile_id bigint,
        profile_name string, profile_deleted boolean, profile_last_updated timestamp,
        profile_attributes array<
            struct<field_name: string, is_required: boolean, max_length: bigint>
        >
    """,
    "detections": """
        occurrence_id bigint, encoding_id bigint, date_time timestamp, broadcaster_id bigint,
        cost decimal(18,4), tv_show_id bigint, origin string, group_occurrence_id bigint,
        last_updated timestamp, last_audit_id string
    """,
    "channels": """
        channel_id bigint, broadcaster_id bigint, affiliate string, callsign string, dma_id string,
        dma_name string, neustar_id bigint, dma_rank bigint
    """,
    "geos": """
        geo_location string, geo_type string, geo_latitude double, geo_longitude double,
        geo_city string, geo_state string, geo_country string, geo_neustar_id bigint
    """,
    "broadcast_weeks": """
        bcw_id string, bcw_index decimal(6,2), bcm_index decimal(6,2), bcw_start_date date,
        bcw_end_date date, bcw_start_datetime_match timestamp, bcw_end_datetime_match timestamp
    """,
    "web_sessions": """
        activity_session_id string, created_time timestamp, sfdc_advertiser_id string,
        calculated_source string, url string, gclid string, ip_address string, zip_code string,
        neustar_dma_id bigint, neustar_country string, neustar_state string, lat double,
        lon double, device_type string, is_bot boolean
    """,
    "pageviews": """
        activity_session_id string, view_time timestamp, referrer string, ip_address string,
        zip_code string, neustar_country string, neustar_state string
    """,
    "ad_reports": """
        report_type string, customer_id bigint, campaign_id bigint, ad_group_id bigint,
        segments_date date, segments_ad_network_type string, segments_click_type string,
        segments_device string, click_view_gclid string, click_view_keyword string,
        click_view_ad_group_ad string, click_view_location_of_presence_city string,
        click_view_location_of_presence_metro string,
        click_view_location_of_presence_most_specific string,
        ad_group_criterion_criterion_id string, metrics_average_cpc double, metrics_ctr double,
        metrics_impressions bigint, metrics_active_view_impressions bigint,
        segments_keyword_ad_group_criterion string, search_term string
    """,
    "phone_calls": """
        call_id string, gclid string, start_time_utc timestamp, duration bigint,
        logged_timestamp string, follow_up_date string, total_calls string, lead_value string,
        answered string, note string
    """,
    "priced_lines": """
        line_id bigint, invoice_id string, invoice_kind string, billing_month string,
        invoice_title string, sfdc_account_id string, sfdc_account_name string,
        account_manager string, currency string, description string, sfdc_product_code string,
        sfdc_advertiser_id string, sfdc_advertiser_name string, encoding_id bigint, isci string,
        li_label string, li_quantity decimal(18,4), li_price decimal(18,4), li_total decimal(18,4),
        min_value decimal(18,4), max_value decimal(18,4), min_applied_at string,
        max_applied_at string, excluded boolean,
        exclusion_details struct<exclusion_type: string, exclusion_task_id: string>,
        encoder_id bigint, encoder_type string, encoder_device_name string,
        encoder_device_location string, bcw_index decimal(6,2), category_orig string,
        affiliate string, callsign string, spot_estimate string, cable_estimate string,
        count_detections bigint
    """,
    "crm_records": """
        id string, object_name string, name string, last_updated__c timestamp, account__c string,
        customer_id__c bigint, profile_id__c bigint, format_id__c bigint, customer__c string,
        profile__c string, match_type__c string, related_rate_card__c string,
        enc_product_code__c string, enc_advertiser__c string, product_code_list__c string,
        currency__c string, billing_type__c string, rate__c decimal(18,4),
        tiers__c array<struct<from_quantity: bigint, price: decimal(18,4)>>, advertiser__c string,
        active_po__c boolean, start_date__c date, end_date__c date, invoice_id__c string,
        status string, record_type_id string, draft_invoice_preview__c string,
        ad_customer_id__c bigint
    """,
    "shows": """
        id bigint, show_id bigint, show_name string, length bigint, is_network boolean,
        is_cable boolean, is_spot boolean, is_canadian boolean, is_hispanic boolean
    """,
    "encoder_groups": """
        encoder_group_id bigint, encoder_group_name string, deleted boolean,
        last_updated timestamp, last_audit_id string
    """,
    "encoders": """
        encoder_id bigint, encoder_name string, encoder_group_id bigint, encoder_type string,
        encoder_location string, deleted boolean, last_updated timestamp, last_audit_id string
    """,
    "crm_extra_records": """
        id bigint, object_name string, name string, last_updated__c timestamp,
        encoder_group_id__c bigint, encoder_id__c bigint, is_deleted__c boolean,
        last_audit_id__c string, sfdc_rate_card_id string, sfdc_product_code string,
        weekly_cable_rate decimal(18,4), weekly_spot_rate decimal(18,4),
        weekly_canadian_rate decimal(18,4), weekly_network_rate decimal(18,4),
        weekly_hispanic_rate decimal(18,4), min_value decimal(18,4), max_value decimal(18,4),
        min_applied_at string, max_applied_at string
    """,
}


class RawTables:
    """Reader for raw tables stored at `<base_path>/<name>.parquet`; `tables[name]` reads one.

    Tables are read with their declared schemas, or with `<schema_folder>/<name>.json` if that
    file exists. With `verify`, which lake ingestion jobs enable, a missing declared column raises
    an error instead of being read as nulls.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        *,
        verify: bool = False,
        schema_folder: str | None = None,
    ):
        self.spark = spark
        self.folder = str(base_path).rstrip("/")
        self.verify = verify
        self.schema_folder = schema_folder
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    def path(self, name: str) -> str:
        """Return the path of a table's Parquet file or directory."""
        return f"{self.folder}/{name}.parquet"

    def stored_schema(self, name: str) -> StructType:
        """Return the actual schema of a table's Parquet files."""
        return self.spark.read.parquet(self.path(name)).schema

    def _open(self, name: str) -> DataFrame:
        df = self.spark.read.schema(self._declared(name)).parquet(self.path(name))
        if self.verify:
            missing = _get_field_paths(df.schema) - _get_field_paths(
                self.stored_schema(name)
            )
            if missing:
                raise ValueError(
                    f"{self.path(name)} lacks the columns {sorted(missing)}"
                )
        return df

    def _declared(self, name: str) -> StructType | str:
        path = f"{self.schema_folder}/{name}.json"
        if self.schema_folder and files.exists(self.spark, path):
            return read_schema_file(self.spark, path)
        return SCHEMAS[name]


def _get_field_paths(schema: StructType) -> set[str]:
    structs = (field for field in schema if isinstance(field.dataType, StructType))
    nested_paths = (
        f"{parent.name}.{path}"
        for parent in structs
        for path in _get_field_paths(parent.dataType)
    )
    return {*schema.names, *nested_paths}
