"""Clean the raw, string-typed retail tables and cast them to typed tables for analytics."""

from collections.abc import Mapping, Sequence
from copy import copy
from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyworks.functions.parsing import is_amount, is_datetime, to_amount, to_datetime
from tallyworks.operators.hot_keys import fits_broadcast, detect_hot_keys, salted_join
from tallyworks.operators.joins import lookup_join
from tallyworks.operators.quality import Rule, passes_rules
from tallyworks.sources.scratch import materialize
from tallyworks.sources.store import Store
from tallyworks.sources.tables import RETAIL_SCHEMAS, TableReader, parquet_tables

AMOUNT_COLUMNS = (
    "transaction_summ",
    "sku_amount",
    "sku_summ",
    "sku_summ_paid",
    "sku_discount",
    "sku_purchase_price",
    "sku_retail_price",
)
DATETIME_COLUMNS = ("transaction_datetime", "analysis_time")

_FORMAT_RULES = [
    *(Rule(column, "amount", is_amount(column)) for column in AMOUNT_COLUMNS),
    *(Rule(column, "datetime", is_datetime(column)) for column in DATETIME_COLUMNS),
]
_CONVERSIONS = dict.fromkeys(AMOUNT_COLUMNS, to_amount) | dict.fromkeys(
    DATETIME_COLUMNS, to_datetime
)


def format_rules(table: str) -> list[Rule]:
    """Return the format validation rules for the amount and datetime columns of ``table``."""
    return format_rules_for(RETAIL_SCHEMAS[table].names)


def format_rules_for(columns: Sequence[str]) -> list[Rule]:
    """Return the format validation rules for the amounts and datetimes in ``columns``."""
    return [rule for rule in _FORMAT_RULES if rule.column in columns]


def cast_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` from validated rows, casting amounts and datetimes from strings."""
    return rows.selectExpr(
        *(f"{_CONVERSIONS.get(name, str)(name)} AS {name}" for name in columns)
    )


def parse_valid_rows(table: str, raw_df: DataFrame) -> DataFrame:
    """Drop malformed rows and cast the rest to their target types."""
    return cast_columns(
        raw_df.filter(passes_rules(format_rules(table))), RETAIL_SCHEMAS[table].names
    )


def clean_table(table: str, raw_df: DataFrame) -> DataFrame:
    """Apply ``parse_valid_rows`` and deduplicate resent receipts."""
    valid_df = parse_valid_rows(table, raw_df)
    return valid_df.distinct() if table == "receipts" else valid_df


def attribute_receipts(
    receipts: DataFrame, cards: DataFrame, hot_cards: Mapping[str, float]
) -> DataFrame:
    """Build purchases by joining dated receipts to card owners. See ``Retail.hot_cards`` for the salted keys."""
    dated = receipts.dropna(subset="transaction_datetime")
    return salted_join(
        dated,
        _get_card_owners(cards),
        "customer_card_id",
        hot_cards,
        spread_by="transaction_id",
    ).select(
        "customer_id",
        "customer_card_id",
        "transaction_id",
        "transaction_summ",
        "transaction_datetime",
        col("transaction_datetime").cast("date").alias("transaction_date"),
        col("transaction_store_id").alias("store_id"),
    )


def _get_card_owners(cards: DataFrame) -> DataFrame:
    return cards.select("customer_card_id", "customer_id").dropna()


class Retail:
    """The five cleaned retail tables, plus any derived tables registered in ``stored``.

    Approximate counts use ``read_raw`` to avoid the cost of cleaning the table.
    """

    def __init__(self, read_cleaned: TableReader, read_raw: TableReader | None = None):
        self._read = cache(read_cleaned)
        self._read_raw = read_raw or self._read
        self.stored: dict[str, DataFrame] = {}

    @classmethod
    def from_raw(cls, read_raw: TableReader) -> "Retail":
        """Clean each raw table lazily, on first access."""
        return cls(lambda table: clean_table(table, read_raw(table)), read_raw)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "Retail":
        """Open a folder containing either raw Parquet tables or a ``Store`` of ingested files."""
        store = Store(spark, folder)
        return (
            cls.from_store(store)
            if "receipts" in store
            else cls.from_raw(parquet_tables(spark, folder))
        )

    @classmethod
    def from_store(cls, store: Store) -> "Retail":
        """Read the ingested tables. Dimension tables, if provided, supply group names and define valid customers."""

        def read_table(table: str) -> DataFrame:
            df = store.read(table)
            if table == "loyalty_cards" and "customer_name" not in df.columns:
                return lookup_join(df, store.read("card_holders"), ["customer_id"])
            if table == "product_grid" and "group_name" not in df.columns:
                group_names = (
                    store.read("sku_groups")
                    .groupBy("group_id")
                    .agg(F.min("group_name").alias("group_name"))
                )
                return lookup_join(df, group_names, ["group_id"], "left")
            return df

        return cls(read_table)

    def storing(self, name: str, derived_df: DataFrame) -> "Retail":
        """Return a copy with ``derived_df`` materialized under ``name``, for jobs that reuse it."""
        return self.using(**{name: materialize(derived_df)})

    def using(self, **derived_tables: DataFrame) -> "Retail":
        """Return a copy with ``derived_tables`` added to ``stored``."""
        retail = copy(self)
        retail.stored = self.stored | derived_tables
        return retail

    @cached_property
    def hot_cards(self) -> dict[str, float]:
        """Hot keys, such as a shared store card, that would skew the join between receipts and cards."""
        return (
            {}
            if fits_broadcast(_get_card_owners(self.cards))
            else detect_hot_keys(self._read_raw("receipts"), "customer_card_id")
        )

    @property
    def purchases(self) -> DataFrame:
        if "purchases" in self.stored:
            return self.stored["purchases"]
        return attribute_receipts(self.receipts, self.cards, self.hot_cards)

    @property
    def receipt_stores(self) -> DataFrame:
        """``transaction_id, store_id`` of every purchase. May include duplicates and non-purchase receipts."""
        if "purchases" in self.stored:
            return self.purchases.select("transaction_id", "store_id")
        return self._read_raw("receipts").selectExpr(
            "transaction_id", "transaction_store_id AS store_id"
        )

    @property
    def cards(self) -> DataFrame:
        return self._read("loyalty_cards")

    @property
    def receipts(self) -> DataFrame:
        return self._read("receipts")

    @property
    def lines(self) -> DataFrame:
        return self._read("receipt_lines")

    @property
    def products(self) -> DataFrame:
        return self._read("product_grid")

    @property
    def prices(self) -> DataFrame:
        return self._read("store_prices")
