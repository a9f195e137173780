"""Parsing and validation of JSON orders and delivery addresses."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, try_variant_get, when

from eddyline.functions.fields import (
    integer,
    iso_time,
    json_amount,
    json_object,
    json_present,
    json_string,
)
from eddyline.job import FileJob, Output, Work
from eddyline.sources.feeds import decode
from eddyline.sources.formats import delimited
from eddyline.sources.tables import ExportTable, SnapshotTable
from eddyline.streaming.job import FeedJob, MicroBatch

# Default apartment number for address records written before the field was added.
DEFAULT_APPNO = "123"


def _get_json_field(document: Column, name: str) -> Column:
    return try_variant_get(document, f"$.{name}", "variant")


def _is_absent_or_valid(field: Column, is_valid: Column) -> Column:
    return ~json_present(field) | is_valid


def _has_id_and_price(item: Column, id_field: str) -> Column:
    return (
        json_string(_get_json_field(item, id_field)).isNotNull()
        & json_amount(_get_json_field(item, "price")).isNotNull()
    )


def decode_orders(lines: DataFrame) -> DataFrame:
    """Decode nested JSON orders. Top-level fields may be missing or null, but must otherwise be valid."""
    field_names = ("transactionId", "orderTime", "promiseTime", "orderItems")
    parsed = json_object(
        col("line"), ", ".join(f"{name} variant" for name in field_names)
    )
    transaction_id, order_time, promise_time, item = (
        col(f"parsed.{name}") for name in field_names
    )
    link = _get_json_field(item, "itemLinkIds")
    fields = {
        "transaction_id": json_string(transaction_id),
        "order_time": iso_time(json_string(order_time)),
        "promise_time": iso_time(json_string(promise_time)),
        "order_amount": json_amount(_get_json_field(item, "price")),
    }
    is_valid = (
        col("parsed").isNotNull()
        & _is_absent_or_valid(transaction_id, col("transaction_id").isNotNull())
        & _is_absent_or_valid(order_time, col("order_time").isNotNull())
        & _is_absent_or_valid(promise_time, col("promise_time").isNotNull())
        & _is_absent_or_valid(
            item,
            _has_id_and_price(item, "orderItemId")
            & _is_absent_or_valid(link, _has_id_and_price(link, "linkId")),
        )
    )
    return decode(lines, parsed, fields, is_valid)


@dataclass(kw_only=True)
class OrderExport(FeedJob):
    """Validate JSON orders and export them as pipe-delimited CSV. A new checkpoint starts a new export."""

    replaces_earlier_output = True
    export = Output(
        ExportTable,
        "transaction_id string, order_time timestamp, promise_time timestamp, order_amount decimal(18,2)",
        file_format=delimited("|"),
    )

    feed: str = "order_docs"

    def stream(self) -> DataFrame:
        return decode_orders(self.lines())

    def process(self, batch: MicroBatch) -> None:
        batch.write(self.export, self.sift(batch, batch.rows))

    def result(self) -> DataFrame:
        return self.export.read()


def decode_addresses(lines: DataFrame) -> DataFrame:
    """Decode addresses of either schema version into the new schema. An explicit null ``appno`` stays null."""
    string_fields = {
        "street": "street",
        "city": "city",
        "state_code": "state",
        "zip": "zip",
    }
    json_schema = "num string, street variant, city variant, state variant, zip variant, appno variant"
    parsed = json_object(col("line"), json_schema)
    appno = col("parsed.appno")
    fields = {
        "num": integer(col("parsed.num")),
        **{
            name: json_string(col(f"parsed.{json_key}"))
            for name, json_key in string_fields.items()
        },
        "appno": when(appno.isNull(), DEFAULT_APPNO).otherwise(json_string(appno)),
    }
    has_required_fields = expr(
        " AND ".join(f"{name} IS NOT NULL" for name in ("num", *string_fields))
    )
    return decode(
        lines,
        parsed,
        fields,
        has_required_fields & _is_absent_or_valid(appno, col("appno").isNotNull()),
    )


@dataclass(kw_only=True)
class AddressSchemaUpgrade(FileJob):
    """Write address records of both schema versions to a single table with the new schema."""

    addresses = Output(
        SnapshotTable,
        "msg_id bigint, num bigint, street string, city string, state_code string, zip string, appno string",
    )

    feed: str = "addresses"

    def process(self, ctx: Work) -> None:
        ctx.write(self.addresses, self.well_formed(ctx, decode_addresses))

    def result(self) -> DataFrame:
        return self.addresses.read()


def order_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid orders, read back from their CSV export.

    The export contains the transaction id, both timestamps and the item price. Quoting lets any string round-trip.
    """
    return OrderExport.over(spark, data_dir).run().result()


def address_schema_upgrade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all valid addresses in the new schema, backfilling the default apartment number in old records.

    The default applies only when the field is missing. Explicit nulls and empty strings are treated as intentional.
    """
    return AddressSchemaUpgrade.over(spark, data_dir).run().result()
