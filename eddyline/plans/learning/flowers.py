"""Jobs that copy flower measurements between storage locations and cluster them with k-means."""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, hypot

from eddyline.functions.fields import any_text, number
from eddyline.job import FileJob, Output, Work
from eddyline.session import scratch_dir
from eddyline.sources.feeds import DelimitedFormat
from eddyline.sources.tables import ExportTable, SnapshotTable

FLOWER_FEED = "flowers"
MEASUREMENT_COLUMNS = ["sepal_length", "sepal_width", "petal_length", "petal_width"]
FLOWER_LINE_FORMAT = DelimitedFormat(
    {**dict.fromkeys(MEASUREMENT_COLUMNS, number), "category": any_text}
)

_FLOWERS_SCHEMA = "sepal_length double, sepal_width double, petal_length double, petal_width double, category string"
_PREVIEW_ROWS = 10
# Measurements are scaled to at most this power of two for fitting, so that sums of squares do not overflow.
_MAX_EXPONENT = 480

_log = logging.getLogger(__name__)


@dataclass(kw_only=True)
class FlowerTableCopy(FileJob):
    """Convert CSV lines into a binary table under ``output``, and copy that table to ``copy_output``.

    Both tables are overwritten. The first rows of the copy are logged.
    """

    table = Output(ExportTable, _FLOWERS_SCHEMA)
    copy = Output(ExportTable, _FLOWERS_SCHEMA, under="copy_output")

    copy_output: str
    feed: str = FLOWER_FEED

    def process(self, ctx: Work) -> None:
        self.table.overwrite(self.well_formed(ctx, FLOWER_LINE_FORMAT.decode))
        self.copy.overwrite(self.table.read())
        _log.info(
            "first rows of the copy:\n%s", self.result().limit(_PREVIEW_ROWS).toPandas()
        )

    def result(self) -> DataFrame:
        return self.copy.read()


def _euclidean_distance(centre: list[float]) -> Column:
    return reduce(
        hypot, (col(name) - value for name, value in zip(MEASUREMENT_COLUMNS, centre))
    )


def _max_abs_measurement() -> Column:
    return greatest(*map(F.abs, MEASUREMENT_COLUMNS))


@dataclass(kw_only=True)
class FlowerClusters(FileJob):
    """Cluster the measurements with k-means, and write each row's cluster and its distances to all centres."""

    assignments = Output(
        SnapshotTable,
        "msg_id bigint, category string, cluster_id int, distances array<double>",
    )

    feed: str = FLOWER_FEED
    clusters: int = 3
    iterations: int = 100
    seed: int = 0

    def process(self, ctx: Work) -> None:
        flowers = self.well_formed(ctx, FLOWER_LINE_FORMAT.decode)
        # Exclude values that overflow a double from the fit, as they are infinitely far from every centre.
        centres = self._fit_centres(
            flowers.select(*MEASUREMENT_COLUMNS).where(
                _max_abs_measurement() < math.inf
            )
        )
        centres += centres[-1:] * (self.clusters - len(centres))
        with_distances = flowers.withColumn(
            "distances", array(*map(_euclidean_distance, centres))
        )
        cluster_id_expr = (
            "array_position(distances, array_min(distances)) - 1 AS cluster_id"
        )
        ctx.write(self.assignments, with_distances.selectExpr("*", cluster_id_expr))

    def _fit_centres(self, points: DataFrame) -> list[list[float]]:
        """Return the fitted cluster centres, or the distinct points if there are at most ``clusters`` of them."""
        distinct_points = sorted(map(list, points.distinct().take(self.clusters + 1)))
        if len(distinct_points) <= self.clusters:
            return distinct_points or [[0.0] * len(MEASUREMENT_COLUMNS)]
        scale = 2.0 ** min(
            0,
            _MAX_EXPONENT
            - math.frexp(points.agg(F.max(_max_abs_measurement())).first()[0])[1],
        )
        features = array_to_vector(
            array(*(col(name) * scale for name in MEASUREMENT_COLUMNS))
        ).alias("features")
        kmeans = KMeans(
            k=self.clusters,
            maxIter=self.iterations,
            initSteps=self.clusters,
            seed=self.seed,
        )
        model = kmeans.setTol(kmeans.getTol() * scale).fit(points.select(features))
        return [(centre / scale).tolist() for centre in model.clusterCenters()]

    def result(self) -> DataFrame:
        distance_exprs = (
            f"distances[{i}] AS distance_{i}" for i in range(self.clusters)
        )
        return self.assignments.read().selectExpr(
            "msg_id", "category", "cluster_id", *distance_exprs
        )


def csv_table_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid flower records, read back from the copied table.

    Rerunning overwrites both tables instead of appending to them.
    """
    return (
        FlowerTableCopy.over(spark, data_dir, copy_output=scratch_dir(spark, "copy"))
        .run()
        .result()
    )


def kmeans_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flower with its k-means cluster (k = 3) and its distances to the centres.

    The four measurements are used unscaled. The category is passed through only for comparison with the clusters.
    """
    return FlowerClusters.over(spark, data_dir).run().result()
