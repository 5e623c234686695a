"""Reports on layovers and connecting flights."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farewatch.functions.times import date_of, minutes_between, parse_time
from farewatch.operators.connections import connections
from farewatch.operators.frames import with_columns_evaluated_once
from farewatch.operators.medians import histogram, with_median_values

TIGHT_MINUTES = 60


def layover_airport_stats(history: DataFrame) -> DataFrame:
    """Compute distinct connection counts (total, tight, overnight) and layover times per airport.

    Excludes connections that change airports or depart before the inbound flight arrives.
    """
    airport = F.col("inbound.destination.displayCode")
    with_timestamps = with_columns_evaluated_once(
        connections(history).filter(airport == F.col("outbound.origin.displayCode")),
        arrives=parse_time("inbound.arrival"),
        leaves=parse_time("outbound.departure"),
    )
    layovers = (
        with_timestamps.filter(F.col("leaves") >= F.col("arrives"))
        .select(
            airport.alias("airport"),
            "arrives",
            "leaves",
            F.col("inbound.flightNumber").alias("inbound_flight"),
            F.col("outbound.flightNumber").alias("outbound_flight"),
        )
        .distinct()
        .withColumn("minutes", minutes_between("arrives", "leaves"))
    )
    overnight_count = F.count_if(date_of("leaves") > date_of("arrives")).alias(
        "overnight"
    )
    duration_histogram = histogram(layovers, ["airport"], "minutes", overnight_count)
    with_medians = with_median_values(duration_histogram, ["airport"], "minutes")
    tight_count = F.when(
        F.col("minutes") < TIGHT_MINUTES, F.col("frequency")
    ).otherwise(0)
    return with_medians.groupBy("airport").agg(
        F.sum("frequency").alias("connections"),
        F.sum(tight_count).alias("tight"),
        F.sum("overnight").alias("overnight"),
        F.avg("middle").alias("median_minutes"),
        F.max("minutes").alias("max_minutes"),
    )
