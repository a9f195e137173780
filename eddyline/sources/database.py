"""Parallel JDBC reads and writes for relational database tables."""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from eddyline.session import is_local, scratch_dir

DATABASE_URL_SETTING = "spark.eddyline.databaseUrl"

_JDBC_BATCH_SIZE = 10_000


@dataclass(frozen=True)
class DatabaseTable:
    """A JDBC table, addressed as ``jdbc:mysql://host/db#name``. ``connections`` limits concurrent tasks."""

    url: str
    name: str
    connections: int = 8

    @classmethod
    def parse(cls, location: str) -> DatabaseTable | None:
        """Parse ``location`` into a table, or return None if it is not a JDBC URL."""
        if not location.startswith("jdbc:"):
            return None
        url, _, name = location.rpartition("#")
        if not url or not name:
            raise ValueError("expected a JDBC address that ends in #table")
        return cls(url, name)

    def append(self, df: DataFrame) -> None:
        """Append ``df``, creating the table if it does not exist. Each task inserts in one transaction."""
        writer = df.repartition(self.connections).write.format("jdbc").mode("append")
        writer.options(
            url=self.url, dbtable=self.name, batchsize=_JDBC_BATCH_SIZE
        ).save()

    def read(self, spark: SparkSession, schema: str, split_by: str) -> DataFrame:
        """Read the table with the given schema, one range of the integer column ``split_by`` per connection."""
        options = {
            "format": "jdbc",
            "url": self.url,
            "dbtable": self.name,
            "fetchsize": _JDBC_BATCH_SIZE,
        }
        lower_bound, upper_bound = self._bounds(spark, split_by)
        if lower_bound is not None:
            options |= {
                "partitionColumn": split_by,
                "lowerBound": lower_bound,
                "upperBound": upper_bound,
            }
        df = spark.read.load(
            **options, customSchema=schema, numPartitions=self.connections
        )
        return df.select(*StructType.fromDDL(schema).names)

    def _bounds(self, spark: SparkSession, column: str) -> Row:
        """Return the minimum and maximum of a column, pushing the aggregation down to the database."""
        db_columns = spark.read.jdbc(self.url, self.name).columns
        name = next(name for name in db_columns if name.lower() == column.lower())
        quoted_name = (
            f"`{name}`"
            if self.url.startswith(("jdbc:mysql", "jdbc:mariadb"))
            else f'"{name}"'
        )
        query = f"SELECT MIN({quoted_name}) AS lowest, MAX({quoted_name}) AS highest FROM {self.name}"
        return spark.read.load(format="jdbc", url=self.url, query=query).first()


def default_database_url(spark: SparkSession) -> str:
    """Return the JDBC URL from the session config. Local sessions default to a new embedded Derby database."""
    if url := spark.conf.get(DATABASE_URL_SETTING, None):
        return url
    if not is_local(spark):
        raise RuntimeError(
            f"set {DATABASE_URL_SETTING} to a database that every executor can reach"
        )
    # Prevent Derby from writing a log file to the working directory.
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    db_dir = urlsplit(scratch_dir(spark, "database"))
    storage = "directory" if db_dir.scheme in ("", "file") else "memory"
    return f"jdbc:derby:{storage}:{db_dir.path};create=true"
