"""The shop's input tables and their explicit schemas. Schema inference is never used.

Stream schemas start with a unique ``msg_id`` and ``arrived_at``, the processing time. Sorting by
``arrived_at`` and then ``msg_id`` gives the arrival order; row order within files is not significant.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from eddyline.sources.database import DatabaseTable
from eddyline.sources.files import Folder
from eddyline.sources.topics import Topic, with_envelope

ARRIVAL_ORDER_COLUMNS = ("arrived_at", "msg_id")
ENVELOPE_SCHEMA = "msg_id bigint, arrived_at timestamp"


@dataclass(frozen=True)
class Input:
    """An input table. ``from_record`` holds SQL expressions that map non-JSON Kafka records to its columns."""

    name: str
    columns: str
    is_stream: bool = True
    from_record: tuple[str, ...] = ()

    @property
    def schema(self) -> str:
        """The full schema as a DDL string."""
        return f"{ENVELOPE_SCHEMA}, {self.columns}" if self.is_stream else self.columns

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``, which holds one Parquet table per input."""
        return f"{str(data_dir).rstrip('/')}/{self.name}.parquet"

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Load the full table from ``data_dir``, which holds one Parquet table per input."""
        return self.read(spark, self.path(data_dir))

    def read(
        self,
        spark: SparkSession,
        location: str,
        file_format: str = "parquet",
        **options: str,
    ) -> DataFrame:
        """Read the full table from the JDBC table or files at ``location``."""
        if table := DatabaseTable.parse(location):
            return table.read(spark, self.schema, split_by=self.schema.split()[0])
        return spark.read.load(location, file_format, self.schema, **options)

    def stream(
        self,
        spark: SparkSession,
        location: str,
        file_format: str = "parquet",
        **options: str,
    ) -> DataFrame:
        """Stream the table from the Kafka topic or incoming files at ``location``."""
        if topic := Topic.parse(location):
            return self.decode_records(topic.stream(spark))
        return spark.readStream.load(
            Folder(spark, location).as_stream_source(),
            file_format,
            self.schema,
            **options,
        )

    def decode_records(self, records: DataFrame) -> DataFrame:
        """Deserialize Kafka records into rows of this table."""
        payload_exprs = self.from_record or (
            f"inline(array(from_json(string(value), '{self.columns}')))",
        )
        return with_envelope(records).selectExpr("msg_id", "arrived_at", *payload_exprs)


USER_BEHAVIOR = Input(
    "user_behavior",
    "user_id bigint, item_id bigint, category_id bigint, behavior string, ts timestamp",
)
RATINGS = Input(
    "ratings", "user_id bigint, product_id bigint, score decimal(5,1), rated_at int"
)
ORDER_EVENTS = Input(
    "order_events",
    "user_id bigint, order_id bigint, behave string, product string, amount int, rowtime timestamp",
)
PAYMENTS = Input(
    "payments",
    "transaction_id bigint, event_time bigint, payee_id bigint, beneficiary_id bigint, "
    "payment_amount decimal(18,2), payment_type string, ingestion_time bigint",
)
SEQUENCED_EVENTS = Input(
    "sequenced_events",
    "event_key bigint, channel string, event_time timestamp, sequence_number bigint, payload string",
)
AD_IMPRESSIONS = Input(
    "ad_impressions",
    "feed string, impression_id string, click string, dt string, c1 string, banner_pos int, site_id string, "
    "site_domain string, site_category string, app_id string, app_domain string, app_category string, "
    "device_id string, device_ip string, device_model string, device_type string, device_conn_type string, "
    "c14 int, c15 int, c16 int, c17 int, c18 int, c19 int, c20 int, c21 int",
)
MACHINE_EVENTS = Input(
    "machine_events", "raw_bytes binary", from_record=("value AS raw_bytes",)
)
CONTROL_MESSAGES = Input(
    "control_messages",
    "topic string, body string",
    from_record=("topic", "string(value) AS body"),
)
RAW_LINES = Input(
    "raw_lines",
    "feed string, line string",
    from_record=("topic AS feed", "string(value) AS line"),
)

CATEGORY_DIM = Input(
    "category_dim", "sub_category_id bigint, parent_category_id bigint", is_stream=False
)
PRODUCTS = Input(
    "products",
    "product_id bigint, product_name string, image_url string, categories string, tags string",
    is_stream=False,
)
CENSUS_RECORDS = Input(
    "census_records",
    "line_id bigint, file_name string, age bigint, workclass string, fnlwgt bigint, education string, "
    "education_num bigint, marital_status string, occupation string, relationship string, race string, "
    "sex string, capital_gain bigint, capital_loss bigint, hours_per_week bigint, native_country string, "
    "income_label string",
    is_stream=False,
)
DOCUMENTS = Input("documents", "doc_id bigint, text string", is_stream=False)

INPUTS = (
    USER_BEHAVIOR,
    RATINGS,
    ORDER_EVENTS,
    PAYMENTS,
    SEQUENCED_EVENTS,
    AD_IMPRESSIONS,
    MACHINE_EVENTS,
    CONTROL_MESSAGES,
    RAW_LINES,
    CATEGORY_DIM,
    PRODUCTS,
    CENSUS_RECORDS,
    DOCUMENTS,
)
