"""Monitoring and analysis reports over hazards, alerts, feeds and weather."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import bands
from ..functions.parse import local_date, parse_double, parse_iso_local
from ..session import shared_root
from .hazards import ts

MAP_LIMIT = 500
RECENT_SUBSCRIPTIONS = 100


def map_order() -> list[Column]:
    """Most severe first, then newest, then id: a total order."""
    return [F.col("severity").desc(), F.col("created_at").desc_nulls_last(), F.col("id").asc()]


def top_ranked(df: DataFrame, order: list[Column], limit: int) -> DataFrame:
    """The first ``limit`` rows in ``order`` with a 1-based ``rank``.

    The limit is planned as a distributed top-k (TakeOrderedAndProject); only
    the ``limit`` survivors meet in one partition to be numbered.
    """
    top = df.orderBy(*order).limit(limit)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def global_rank(df: DataFrame, order: list[Column]) -> DataFrame:
    """A consecutive 1-based ``rank`` over a whole table in ``order``, without a single-task window.

    The table is range-sorted and checkpointed to the shared folder (so both
    passes below see identical partitions), each partition's row count gives
    its offset, and a row's rank is its offset plus its position.
    """
    shared_root(df.sparkSession)
    sorted_df = df.orderBy(*order).withColumns({"_pid": F.spark_partition_id(), "_mid": F.monotonically_increasing_id()})
    sorted_df = sorted_df.checkpoint(eager=True)
    sizes = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_off", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select("_pid", "_off")
    position = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (
        sorted_df.join(F.broadcast(offsets), "_pid")
        .withColumn("rank", (F.col("_off") + position + 1).cast("int"))
        .drop("_pid", "_mid", "_off")
    )


def rank_within(df: DataFrame, group: str, order: list[Column], out: str = "rank") -> DataFrame:
    """A 1-based rank per ``group`` in ``order``, safe when one group holds most rows.

    A window partitioned by the group would put a hot group into one task.
    Instead the table is range-sorted by (group, order), which splits a hot
    group across partitions, and checkpointed. For each (partition, group)
    the row count and first row id are aggregated (a table of at most
    groups + partitions rows); a window over that small table, per group in
    partition order, gives each partition's offset; a row's rank is its
    offset plus its position inside its partition.
    """
    shared_root(df.sparkSession)
    sorted_df = df.orderBy(F.col(group), *order).withColumns(
        {"_pid": F.spark_partition_id(), "_mid": F.monotonically_increasing_id()}
    ).checkpoint(eager=True)
    pieces = sorted_df.groupBy("_pid", group).agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))).select("_pid", group, "_off", "_first")
    offsets = offsets.withColumnRenamed("_pid", "_opid").withColumnRenamed(group, "_ogroup")
    on = (sorted_df["_pid"] == offsets["_opid"]) & sorted_df[group].eqNullSafe(offsets["_ogroup"])
    return (
        sorted_df.join(offsets, on)
        .withColumn(out, (F.col("_off") + F.col("_mid") - F.col("_first") + 1).cast("int"))
        .drop("_pid", "_mid", "_off", "_first", "_opid", "_ogroup")
    )


def hazard_summary(live: DataFrame) -> DataFrame:
    """Count, mean and maximum severity per type plus an 'ALL' row (present even when empty)."""
    stats = [
        F.count(F.lit(1)).alias("hazard_count"),
        F.avg("severity").alias("avg_severity"),
        F.max("severity").alias("max_severity"),
    ]
    per_type = live.groupBy("type").agg(*stats)
    overall = live.agg(*stats).select(F.lit("ALL").alias("type"), "hazard_count", "avg_severity", "max_severity")
    return per_type.unionByName(overall)


def severity_distribution(live: DataFrame) -> DataFrame:
    return live.groupBy("severity").agg(F.count(F.lit(1)).alias("hazard_count")).orderBy("severity")


def alert_stats(history: DataFrame, as_of: str) -> DataFrame:
    """Rows, distinct users and rows of the last 24 h; one row, zeros when empty."""
    now = ts(as_of)
    recent = (F.col("sent_at") > now - F.make_dt_interval(F.lit(1))) & (F.col("sent_at") <= now)
    return history.agg(
        F.count(F.lit(1)).alias("total_alerts"),
        F.countDistinct("user_id").alias("unique_users"),
        F.count_if(F.coalesce(recent, F.lit(False))).alias("alerts_last_24h"),
    )


def map_hazards(live: DataFrame, limit: int = MAP_LIMIT) -> DataFrame:
    return top_ranked(live, map_order(), limit).select(
        "rank", "id", "type", "severity", "longitude", "latitude", "description", "source_id", "created_at", "expires_at"
    )


def hazard_details(live: DataFrame) -> DataFrame:
    """Every filtered live hazard in map order, expiry shown to the minute."""
    ranked = global_rank(live, map_order())
    return ranked.select(
        "rank", "type", "severity", "description", "source_id",
        F.date_format("expires_at", "yyyy-MM-dd HH:mm").alias("expires"),
    )


def user_subscriptions(subs: DataFrame) -> DataFrame:
    """Each user's routes newest first, with a 1-based position (skew-safe, see ``rank_within``)."""
    ranked = rank_within(
        subs.select("id", "user_id", "route_name", "route_wkt", "alert_enabled", "severity_threshold", "created_at"),
        "user_id", [F.col("created_at").desc_nulls_last(), F.col("id").asc()], out="position",
    )
    return ranked.select(
        "id", "user_id", "position", "route_name", "route_wkt", "alert_enabled", "severity_threshold", "created_at"
    )


def recent_subscriptions(subs: DataFrame, limit: int = RECENT_SUBSCRIPTIONS) -> DataFrame:
    order = [F.col("created_at").desc_nulls_last(), F.col("id").asc()]
    return top_ranked(subs, order, limit).select(
        "rank", "id", "user_id", "route_name", "alert_enabled", "severity_threshold", "created_at"
    )


def hazard_trend_daily(hazards: DataFrame) -> DataFrame:
    """New hazards per local day and type: count, mean and maximum severity."""
    return (
        hazards.where(F.col("created_at").isNotNull())
        .withColumn("day", local_date(F.col("created_at")))
        .groupBy("day", "type")
        .agg(F.count(F.lit(1)).alias("new_hazards"), F.avg("severity").alias("avg_severity"), F.max("severity").alias("max_severity"))
    )


def persistent_poor_air(observations: DataFrame, threshold: int = bands.AQI_MIN_HAZARD) -> DataFrame:
    """Observed days, days at or above the sensitive-groups band, peak index, per area and pollutant."""
    day = F.col("date_observed")
    agg = observations.groupBy("reporting_area", "parameter").agg(
        F.countDistinct(day).alias("observed_days"),
        F.countDistinct(F.when(F.col("aqi") >= threshold, day)).alias("poor_days"),
        F.max("aqi").alias("peak_aqi"),
    )
    return agg.withColumn("poor_share", F.col("poor_days") / F.col("observed_days"))


def segment_speed_quantiles(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact reading count and approximate median and 90th percentile per segment.

    ``percentile_approx`` is a mergeable sketch, so a segment holding a large
    share of all readings is still pre-aggregated on every partition.
    """
    valid = readings.where(F.col("current_speed").isNotNull() & (F.col("current_speed") >= 0))
    q = valid.groupBy("segment_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx("current_speed", [0.5, 0.9], accuracy).alias("_q"),
    )
    return q.select("segment_id", "readings", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def alerted_users_daily(history: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: exact alerts and failures, approximate distinct users (HyperLogLog++)."""
    return (
        history.where(F.col("sent_at").isNotNull())
        .withColumn("day", F.to_date("sent_at"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("alerts"),
            F.count_if(F.coalesce(F.col("delivery_status") == "failed", F.lit(False))).alias("failed"),
            F.approx_count_distinct("user_id", rsd).alias("users_approx"),
        )
    )


def delivery_failure_report(history: DataFrame) -> DataFrame:
    """Failures per day and error message with the day's failure rate."""
    dated = history.where(F.col("sent_at").isNotNull()).withColumn("day", F.to_date("sent_at"))
    totals = dated.groupBy("day").agg(F.count(F.lit(1)).alias("day_total"))
    failures = dated.where(F.col("delivery_status") == "failed").groupBy("day", "error_message").agg(
        F.count(F.lit(1)).alias("failures")
    )
    return failures.join(totals, "day").withColumn("failure_rate", F.col("failures") / F.col("day_total")).select(
        "day", "error_message", "failures", "day_total", "failure_rate"
    )


def _feed_quality(name: str, feed: DataFrame, lat: str, lon: str, time_col: str | None) -> DataFrame:
    bad_coords = parse_double(F.col(lat)).isNull() | parse_double(F.col(lon)).isNull()
    if time_col is None:
        bad_time = F.lit(False)
        late = F.lit(False)
    else:
        parsed = parse_iso_local(F.col(time_col))
        bad_time = parsed.isNull()
        late = F.coalesce(F.col("landed_at") > parsed + F.make_dt_interval(F.lit(0), F.lit(1)), F.lit(False))
    distinct_rows = feed.distinct().select(F.count(F.lit(1))).scalar()
    return feed.agg(
        F.lit(name).alias("feed"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(bad_coords).alias("bad_coordinates"),
        F.count_if(bad_time).alias("bad_time"),
        F.count_if(late).alias("late_rows"),
    ).select("feed", "rows", (F.col("rows") - distinct_rows).alias("repeated_rows"), "bad_coordinates", "bad_time", "late_rows")


def feed_quality(permits: DataFrame, complaints: DataFrame, traffic: DataFrame) -> DataFrame:
    """Rows, repeats, unusable coordinates, unparseable and late times per landed feed."""
    permit_q = _feed_quality("permit_feed", permits, "latitude", "longitude", "issue_date").withColumn(
        "late_rows", F.lit(0).cast("long")
    )
    return permit_q.unionByName(_feed_quality("complaint_feed", complaints, "latitude", "longitude", "created_date")).unionByName(
        _feed_quality("traffic_feed", traffic, "start_lat", "start_lon", "time")
    )


def weather_lookup(weather: DataFrame, cities: DataFrame) -> DataFrame:
    """Stored weather of each requested city, nulls for unknown cities."""
    return cities.select("city").distinct().join(weather.drop("landed_at"), "city", "left")


def wind_amplifier(weather: DataFrame) -> DataFrame:
    return weather.select("city", "wind_speed_mph", bands.wind_multiplier(F.col("wind_speed_mph")).alias("multiplier"))


def counts_row(spark: SparkSession, **counts: Column) -> DataFrame:
    """One row of named scalar-subquery values (no join between the counted tables)."""
    return spark.range(1).select(*[c.alias(k) for k, c in counts.items()])
