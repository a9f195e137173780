"""A content-addressed archive of WARC records.

The archive is a directory with two tables. ``payloads`` stores deduplicated payloads keyed by SHA-256 digest. ``heads``
stores the exact bytes that precede the payload in each record: the WARC header and any HTTP header. Joining the tables
reconstructs the original records, and each payload is verified against its digest on read.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    lit,
    nullif,
    octet_length,
    pmod,
    raise_error,
    regexp_extract,
    replace,
    sequence,
    sha1,
    sha2,
    substring_index,
    unhex,
    when,
    xxhash64,
)

from eddyline.llm.joins import lookup_join, salted_join
from eddyline.llm.scratch import scratch_tables
from eddyline.session import Materialiser

LINE_END = "\r\n"
BLANK_LINE = LINE_END * 2

# WARC 1.1 header values for HTTP response records and identical-payload revisit records.
_HTTP_RESPONSE_CONTENT_TYPE = "application/http;msgtype=response"
_HTML_CONTENT_TYPE = "text/html; charset=utf-8"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_PAGE_RECORD_ID_PREFIX = "<urn:eddyline:page:"

_HEADS_SCHEMA = "head binary, digest binary, has_payload boolean, replica long"
_PAYLOADS_SCHEMA = "digest binary, payload binary, replicas long"

# To limit join skew, a payload is replicated once per this many records that reference it.
_RECORDS_PER_REPLICA = 128


@dataclass(frozen=True)
class Archive:
    """A write-once archive on any Hadoop file system. An existing archive is never overwritten."""

    spark: SparkSession
    location: str

    def write_pages(
        self,
        pages: DataFrame,
        captured_at: datetime = datetime.fromtimestamp(0, UTC),
        min_revisit_bytes: int = 1000,
    ) -> Archive:
        """Write one record per row of ``pages`` (page_id, url, html), with the UTF-8 encoded HTML as its payload.

        Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the largest id becomes a
        response record and the rest become revisit records that refer to it. All other pages become responses, though
        their payloads are still deduplicated in storage. Null HTML becomes an empty payload, a null URL becomes
        ``about:blank``, and whitespace in URLs is percent-encoded. Duplicate rows each get a record. A page with a
        null id becomes a response whose record id contains no page id.
        """
        payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
        source_df = pages.select(
            col("page_id").cast("long"),
            col("url").cast("string"),
            payload.alias("payload"),
        )
        with scratch_tables(self.spark) as materialise:
            index_df = materialise(source_df.select("page_id", "url", *_fingerprints()))
            large_by_digest = index_df.filter(col("size") >= min_revisit_bytes).groupBy(
                "digest"
            )
            latest_df = large_by_digest.agg(
                F.max("page_id").alias("latest"), count("*").alias("pages")
            ).filter("pages > 1")
            original_id = when(col("latest") != col("page_id"), col("latest"))
            heads_df = salted_join(
                index_df, latest_df, "digest", "page_id"
            ).withColumns(
                {
                    "head": _build_page_headers(original_id, captured_at),
                    "has_payload": original_id.isNull(),
                }
            )
            return self._write(heads_df, index_df, source_df, materialise)

    def write_records(self, records: DataFrame) -> Archive:
        """Write ``records`` (head, payload) of any type unchanged, such as the output of ``read_warc_files``."""
        with scratch_tables(self.spark) as materialise:
            source_df = records.select(
                *(coalesce(name, lit(b"")).alias(name) for name in ("head", "payload"))
            )
            index_df = materialise(
                source_df.select(
                    "head", lit(True).alias("has_payload"), *_fingerprints()
                )
            )
            return self._write(index_df, index_df, source_df, materialise)

    def records(self) -> DataFrame:
        """Return the original bytes of each ``record`` and its full ``payload``, which a page's revisit record omits.

        The read fails if a payload is missing or does not match its digest. An empty archive returns no rows.
        """
        digest_matches = unhex(sha2("payload", 256)) == col("digest")
        verified_df = self.payloads().select(
            "digest", "replicas", when(digest_matches, col("payload")).alias("payload")
        )
        replicated_df = verified_df.withColumn(
            "replica", explode(sequence(lit(0), col("replicas") - 1))
        )
        joined_df = self.heads().join(replicated_df, ["digest", "replica"], "left")
        error_message = concat(
            lit("payload is missing or damaged: sha256 "), F.hex("digest")
        )
        payload = coalesce("payload", raise_error(error_message))
        body = when(col("has_payload"), payload).otherwise(lit(b""))
        record = concat("head", body, lit(BLANK_LINE.encode()))
        return joined_df.select(record.alias("record"), payload.alias("payload"))

    def heads(self) -> DataFrame:
        """Read the stored record headers, for queries that do not need payloads."""
        return self.spark.read.schema(_HEADS_SCHEMA).parquet(f"{self.location}/heads")

    def payloads(self) -> DataFrame:
        """Read the stored payloads."""
        return self.spark.read.schema(_PAYLOADS_SCHEMA).parquet(
            f"{self.location}/payloads"
        )

    def _write(
        self,
        heads_df: DataFrame,
        index_df: DataFrame,
        source_df: DataFrame,
        materialise: Materialiser,
    ) -> Archive:
        """Write the distinct payloads of ``source_df``, then ``heads_df``. Only duplicate payloads are shuffled."""
        same_content = (F.min("sha1") == F.max("sha1")) & (
            F.min("size") == F.max("size")
        )
        collision_error = raise_error(
            concat(lit("different payloads have sha256 "), F.hex("digest"))
        )
        ref_counts_df = index_df.groupBy("digest").agg(
            when(same_content, count("*")).otherwise(collision_error).alias("uses")
        )
        replicas = ceil(col("uses") / _RECORDS_PER_REPLICA).alias("replicas")
        duplicates_df = materialise(
            ref_counts_df.filter("uses > 1").select("digest", replicas)
        )

        hashed_df = source_df.select(
            _digest(), "payload", xxhash64(source_df.columns[0]).alias("record")
        )
        hashed_df = lookup_join(hashed_df, duplicates_df, "digest", "record").select(
            "digest", "payload", "replicas"
        )
        unique_df = hashed_df.filter("replicas IS NULL").withColumn("replicas", lit(1))
        payloads_df = unique_df.union(
            hashed_df.filter("replicas IS NOT NULL").dropDuplicates(["digest"])
        )
        payloads_df.write.parquet(f"{self.location}/payloads", compression="zstd")

        replica = pmod(xxhash64("head"), coalesce("replicas", lit(1))).alias("replica")
        salted_df = lookup_join(heads_df, duplicates_df, "digest", "head").select(
            "head", "digest", "has_payload", replica
        )
        salted_df.write.parquet(f"{self.location}/heads", compression="zstd")
        return self


def extract_header_field(record: Column, name: str) -> Column:
    """Extract a WARC header field from a record or head, or null if it is missing or empty."""
    header = substring_index(record.cast("string"), BLANK_LINE, 1)
    return nullif(
        regexp_extract(header, rf"(?i)\r\n\Q{name}\E:[ \t]*([^\r\n]*)", 1), lit("")
    )


def extract_page_id(record_id: Column) -> Column:
    """Extract the page id from a record id written by ``Archive.write_pages``, or null if it has none."""
    return regexp_extract(
        record_id, rf"^{_PAGE_RECORD_ID_PREFIX}(-?\d+)>$", 1
    ).try_cast("long")


def _digest() -> Column:
    return unhex(sha2("payload", 256)).alias("digest")


def _fingerprints() -> list[Column]:
    return [
        _digest(),
        sha1("payload").alias("sha1"),
        octet_length("payload").cast("long").alias("size"),
    ]


def _build_page_headers(original_id: Column, captured_at: datetime) -> Column:
    """Build a page's WARC and HTTP headers. The record is a revisit if ``original_id`` is not null."""

    def format_header(start_line: str, fields: dict[str, Column]) -> Column:
        field_lines = (
            concat(lit(f"{name}: "), value.cast("string"))
            for name, value in fields.items()
        )
        return concat(
            concat_ws(LINE_END, lit(start_line), *field_lines), lit(BLANK_LINE)
        )

    def format_record_id(identifier: Column) -> Column:
        return concat(lit(_PAGE_RECORD_ID_PREFIX), identifier, lit(">"))

    uri = coalesce("url", lit("about:blank"))
    for char in " \t\r\n":
        uri = replace(uri, lit(char), lit(f"%{ord(char):02X}"))
    fallback_id = concat(lit("unnumbered-"), sha1(concat(uri, "sha1")))
    is_revisit = original_id.isNotNull()
    http_header = format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": lit(_HTML_CONTENT_TYPE), "Content-Length": col("size")},
    )
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": format_record_id(
            coalesce(col("page_id").cast("string"), fallback_id)
        ),
        "WARC-Date": lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": concat(lit("sha1:"), "sha1"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": format_record_id(original_id.cast("string")),
        "Content-Type": lit(_HTTP_RESPONSE_CONTENT_TYPE),
        "Content-Length": octet_length(http_header)
        + when(is_revisit, 0).otherwise(col("size")),
    }
    return concat(format_header("WARC/1.1", fields), http_header).cast("binary")
