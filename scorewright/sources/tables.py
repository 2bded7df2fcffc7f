"""The input tables and their declared schemas."""

from __future__ import annotations

from copy import copy
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from scorewright.sources import folders
from scorewright.sources.csv_files import read_exported_csv

SCHEMAS = {
    "supplier_registry": """
        id bigint, name string, province string, type int, fund double, state int, is_mvp int,
        vip_level int, regchecktime string, createtime string""",
    "supplier_metrics": """
        supplier_id bigint, attach_count bigint, service_level_average double,
        instock_service_average double, instock_product_average double,
        instock_deliverspeed_average double, iswin_count bigint, price_level_average double,
        tender_count bigint, semester_tender_count bigint, bidconcern_count bigint,
        semester_bidconcern_count bigint, login_days bigint, semester_login_days bigint,
        integrity_count bigint, contract_rate double, instock_honesty_average double""",
    "user_accounts": "id bigint, company_id bigint",
    "operator_log": "log_id bigint, user_id bigint, operator_type int, operate_time timestamp_ntz",
    "bid_tenders": "tender_id bigint, supplier_id bigint, tendertime timestamp_ntz, iswin int",
    "name_lists": "list_name string, name string, note string",
    "campaign_leads": "lead_id bigint, campaign int, name string, province string, probability double",
    "campaign_conversions": "campaign int, name string, opened_at timestamp_ntz",
    "call_outcomes": """
        call_id bigint, campaign int, name string, called_at timestamp_ntz, intent int, remarks string""",
    "credit_borrowers": """
        row_id bigint, target int, utilization double, age int, late_payments int, debt_ratio double,
        monthly_income double, open_lines int, dependents int, guarantees int, housing string,
        occupation string""",
    "credit_file_lines": "line_id bigint, file_name string, raw_line string",
}


class Tables:
    """Read the tables in an input directory from ``<table>.parquet``, falling back to ``<table>.csv``.

    Each path may be a file or a directory. Declared columns that are missing from Parquet files are read as null.
    ``strict`` checks one footer per table and raises instead; jobs with downstream consumers enable it.
    """

    def __init__(
        self, spark: SparkSession, input_dir: str, strict: bool = False
    ) -> None:
        self.spark = spark
        self.input_dir = input_dir
        self.strict = strict

    def path(self, table: str, extension: str = "parquet") -> str:
        """Return the path of ``table`` in the given format."""
        return f"{self.input_dir}/{table}.{extension}"

    def is_csv(self, table: str) -> bool:
        """Return whether ``table`` exists only as CSV, which is common for manually maintained lists."""
        return not folders.exists(self.spark, self.path(table)) and folders.exists(
            self.spark, self.path(table, "csv")
        )

    def read(self, table: str) -> DataFrame:
        """Read ``table`` with its declared schema, if it has one. Missing or corrupt files raise an error."""
        schema = SCHEMAS.get(table)
        if self.is_csv(table):
            return read_exported_csv(self.spark, self.path(table, "csv"), schema)
        reader = self.spark.read.options(
            ignoreCorruptFiles=False, ignoreMissingFiles=False
        )
        if self.strict and schema:
            missing_cols = set(StructType.fromDDL(schema).names) - set(
                reader.parquet(self.path(table)).columns
            )
            if missing_cols:
                raise ValueError(
                    f"{self.path(table)} lacks the columns {sorted(missing_cols)}"
                )
        return reader.load(self.path(table), "parquet", schema)

    def with_leads(self, leads: DataFrame) -> Tables:
        """Return a copy that uses ``leads`` from another source, such as an archive."""
        tables = copy(self)
        tables.leads = leads
        return tables

    @cached_property
    def registry(self) -> DataFrame:
        """One row per registered supplier."""
        return self.read("supplier_registry")

    @cached_property
    def metrics(self) -> DataFrame:
        """The platform's counters and ratings, at most one row per supplier."""
        return self.read("supplier_metrics")

    @cached_property
    def accounts(self) -> DataFrame:
        """One row per login account, with the supplier it belongs to."""
        return self.read("user_accounts")

    @cached_property
    def clicks(self) -> DataFrame:
        """Click events on the membership pages; may contain duplicate deliveries."""
        return self.read("operator_log")

    @cached_property
    def bids(self) -> DataFrame:
        """One row per bid on a tender."""
        return self.read("bid_tenders")

    @cached_property
    def name_lists(self) -> DataFrame:
        """Entries in the sales team's manually maintained lists."""
        return self.read("name_lists")

    @cached_property
    def leads(self) -> DataFrame:
        """Leads issued in past campaigns."""
        return self.read("campaign_leads")

    @cached_property
    def conversions(self) -> DataFrame:
        """Membership purchases, as reported per campaign."""
        return self.read("campaign_conversions")

    @cached_property
    def calls(self) -> DataFrame:
        """Call outcomes from the completed call sheets."""
        return self.read("call_outcomes")

    @cached_property
    def member_sheet(self) -> DataFrame:
        """The manually created sheet of member ids. Its column count varies, so it has no declared schema."""
        return self.read("member_id_sheet")

    @cached_property
    def borrowers(self) -> DataFrame:
        """One row per past borrower."""
        return self.read("credit_borrowers")

    @cached_property
    def credit_lines(self) -> DataFrame:
        """The raw text lines of incoming applicant files."""
        return self.read("credit_file_lines")
