"""Top speed per car, computed from a feed of ``(car,speed,distance,ts)`` lines."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, regexp_extract, struct

from eddyline.functions.fields import integer, number
from eddyline.functions.time import MILLISECOND, SECOND
from eddyline.job import Output
from eddyline.kernels.triggers import DeltaTrigger
from eddyline.operators.joins import lookup_join
from eddyline.operators.lookback import lookback, reaching_back
from eddyline.operators.ranking import top_k
from eddyline.operators.scan import running_max, scan
from eddyline.operators.slicing import SlicePlan
from eddyline.operators.triggers import fire
from eddyline.sources.feeds import DelimitedFormat
from eddyline.sources.formats import CSV_LINES
from eddyline.sources.inputs import ENVELOPE_SCHEMA
from eddyline.sources.tables import AppendTable, KeyedTable
from eddyline.streaming.job import FeedJob, MicroBatch, State

CAR_READINGS = DelimitedFormat(
    {"car_id": integer, "speed": integer, "distance": number, "ts": integer}
)

_READING_SCHEMA = "car_id bigint, speed bigint, distance double, ts bigint"


def decode_readings(lines: DataFrame) -> DataFrame:
    """Parse car readings from lines enclosed in parentheses."""
    return CAR_READINGS.decode(lines, regexp_extract("line", r"\A\((.*)\)\z", 1))


@dataclass(kw_only=True)
class CarTopSpeeds(FeedJob):
    """Write a car's fastest recent reading as a CSV line each time it has driven more than ``metres``.

    A reading is recent if it is less than ``span`` older than the car's latest. Ties are broken by earliest arrival.
    """

    top_speeds = Output(
        AppendTable, f"msg_id bigint, {_READING_SCHEMA}", file_format=CSV_LINES
    )
    # The odometer field stores the distance at the car's last report, which is the baseline for the next trigger.
    # Only the fastest reading per millisecond of the span is retained, which bounds the state size per car.
    recent = State(
        KeyedTable,
        f"car_id bigint, readings array<struct<{ENVELOPE_SCHEMA}, {_READING_SCHEMA}, odometer double>>",
        keys=["car_id"],
    )

    feed: str = "cars"
    metres: float = 50.0
    span: timedelta = 10 * SECOND

    def stream(self) -> DataFrame:
        return decode_readings(self.lines())

    def process(self, batch: MicroBatch) -> None:
        new_readings = self.sift(batch, batch.rows)
        previous_readings = batch.previous_for(self.recent, new_readings).selectExpr(
            "inline(readings)"
        )
        readings = new_readings.selectExpr("*", "distance AS odometer").unionByName(
            previous_readings
        )
        slice_plan = SlicePlan.sample(
            readings, ["car_id"], costly=True, for_kernel=True
        )
        # Only a new maximum distance can fire the trigger, so it is safe to evaluate it on the running maximum.
        progress = scan(
            readings,
            slice_plan.keys,
            slicing=slice_plan,
            farthest=running_max("odometer"),
            latest_ts=running_max("ts"),
        )
        flagged = batch.keep(
            fire(
                batch.keep(progress),
                slice_plan.keys,
                DeltaTrigger("farthest", self.metres),
                slice_plan,
            )
        )

        lookback_start = reaching_back("latest_ts", f"{self.span // MILLISECOND - 1}")
        reports = lookback(
            flagged.select(
                "msg_id",
                "arrived_at",
                "car_id",
                "speed",
                "distance",
                "ts",
                "latest_ts",
                "fired",
            ),
            slice_plan.keys,
            time="ts",
            since=f"if(fired, {lookback_start}, NULL)",
            until="latest_ts",
            least={
                "fastest": "struct(~speed AS slowness, arrived_at, msg_id, distance, ts)"
            },
            slicing=slice_plan,
        )
        output_exprs = [
            "msg_id",
            "car_id",
            "~fastest.slowness AS speed",
            "fastest.distance",
            "fastest.ts",
        ]
        batch.write(self.top_speeds, reports.selectExpr(*output_exprs))

        car_state = flagged.groupBy("car_id").agg(
            expr("coalesce(max(if(fired, farthest, NULL)), min(farthest)) AS odometer"),
            F.max("ts").alias("latest_ts"),
        )
        recent_readings = lookup_join(
            readings.drop("odometer"), car_state, slice_plan.keys
        ).filter(f"ts >= {lookback_start}")
        fastest_by_car = top_k(
            recent_readings, ["car_id", "ts"], ["speed DESC", "arrived_at", "msg_id"], 1
        ).groupBy("car_id")
        batch.write(
            self.recent,
            fastest_by_car.agg(
                collect_list(struct(*previous_readings.columns)).alias("readings")
            ),
        )

    def result(self) -> DataFrame:
        return self.top_speeds.read()


def car_top_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each car's fastest reading of the last 10 seconds every time it has driven more than 50 metres.

    Readings are processed in arrival order. Each row has the message id of the triggering reading and the values of
    the fastest reading.
    """
    return CarTopSpeeds.over(spark, data_dir).run().result()
