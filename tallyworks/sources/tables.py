"""Input table schemas and a Parquet reader that applies them."""

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TableReader = Callable[[str], DataFrame]

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DATE = DateType()


def text_schema(*columns: str) -> StructType:
    """Build a schema in which every column is a string."""
    return _schema(**dict.fromkeys(columns, TEXT))


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Raw retail values arrive as strings; ``retail.cleaning`` casts them to their target types.
RETAIL_SCHEMAS = {
    "loyalty_cards": text_schema(
        "customer_card_id",
        "customer_id",
        "customer_name",
        "customer_surname",
        "customer_primary_email",
        "customer_primary_phone",
    ),
    "receipts": text_schema(
        "transaction_id",
        "customer_card_id",
        "transaction_summ",
        "transaction_datetime",
        "transaction_store_id",
    ),
    "receipt_lines": text_schema(
        "transaction_id",
        "sku_id",
        "sku_amount",
        "sku_summ",
        "sku_summ_paid",
        "sku_discount",
    ),
    "product_grid": text_schema("sku_id", "sku_name", "group_id", "group_name"),
    "store_prices": text_schema(
        "transaction_store_id", "sku_id", "sku_purchase_price", "sku_retail_price"
    ),
}

# Master data for card holders and product groups. ``record_id`` is a surrogate key with no business meaning.
REGISTER_SCHEMAS = {
    "card_holders": _schema(
        record_id=LONG, **dict.fromkeys(RETAIL_SCHEMAS["loyalty_cards"].names[1:], TEXT)
    ),
    "sku_groups": _schema(record_id=LONG, group_id=TEXT, group_name=TEXT),
}

# ``time_of_day`` is in seconds since midnight.
SCHOOL_SCHEMAS = {
    "peers": _schema(nickname=TEXT, birthday=DATE),
    "study_tasks": _schema(title=TEXT, parent_task=TEXT, max_xp=INT),
    "task_checks": _schema(check_id=LONG, peer=TEXT, task=TEXT, check_date=DATE),
    "check_log": _schema(
        log_id=LONG,
        check_id=LONG,
        stage=TEXT,
        checking_peer=TEXT,
        status=TEXT,
        time_of_day=INT,
        xp_amount=INT,
    ),
    "peer_links": _schema(
        link_id=LONG, kind=TEXT, peer1=TEXT, peer2=TEXT, points_amount=LONG
    ),
    "time_tracking": _schema(
        track_id=LONG, peer=TEXT, track_date=DATE, time_of_day=INT, state=INT
    ),
    "review_calls": _schema(
        call_id=LONG,
        stage=TEXT,
        checked_peer=TEXT,
        checking_peer=TEXT,
        task=TEXT,
        status=TEXT,
        called_at=TimestampNTZType(),
    ),
}

SCHEMAS = RETAIL_SCHEMAS | REGISTER_SCHEMAS | SCHOOL_SCHEMAS


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


def parquet_tables(spark: SparkSession, folder: str) -> TableReader:
    """Return a reader that loads ``<folder>/<table>.parquet`` on first use.

    Each table's files are listed only once, so all callers sharing a reader see the same rows.
    """

    @cache
    def read_table(table: str) -> DataFrame:
        return spark.read.schema(SCHEMAS[table]).parquet(f"{folder}/{table}.parquet")

    return read_table
