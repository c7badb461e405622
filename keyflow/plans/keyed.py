"""Keyed jobs: per-reading rolling aggregates, count windows, projections, routing, placement."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.text import utf16_length
from keyflow.operators import balance, count_windows, hooks, partitioning, percentiles, rolling, routing, stepwise
from keyflow.operators.time_windows import Aggregate
from keyflow.plans import inputs
from keyflow.session import stored
from keyflow.sinks.text import write_one_file, write_table


def rolling_max_by_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reading, the whole hottest reading of its sensor so far (earliest arrival on ties)."""
    return rolling.max_record_so_far(*inputs.ordered_readings(spark, data_dir))


def rolling_max_first_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reading, the sensor's highest temperature so far with its first reading's timestamp."""
    return rolling.max_with_first_fields(*inputs.ordered_readings(spark, data_dir))


def rolling_reduce_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reading, its own timestamp with the sensor's highest temperature so far."""
    return rolling.reduce_max(*inputs.ordered_readings(spark, data_dir))


def run_of_high() -> Aggregate:
    """How many readings in a row, up to the last, are above 30 degrees, as an example of a user's own fold."""

    def stretch(run: Column, whole: Column) -> Column:
        return F.struct(run.cast("long").alias("run"), whole.alias("whole"))

    def is_high(reading: Column) -> Column:
        return (reading["temperature"] > 30) & ~F.isnan(reading["temperature"])

    def merge(a: Column, b: Column) -> Column:
        """A run that fills the later stretch goes on from the earlier one."""
        return stretch(b["run"] + F.when(b["whole"], a["run"]).otherwise(0), a["whole"] & b["whole"])

    return Aggregate(
        empty=stretch(F.lit(0), F.lit(True)),
        add=lambda a, reading: merge(a, stretch(is_high(reading).cast("int"), is_high(reading))),
        merge=merge,
        result=lambda a: a["run"],
    )


def rolling_user_fold(
    spark: SparkSession, data_dir: str, fold: Aggregate | None = None, name: str = "high_run"
) -> DataFrame:
    """Per reading, the caller's own fold of its sensor's readings so far; by default the run above 30 degrees."""
    readings, chunk = inputs.ordered_readings(spark, data_dir)
    return rolling.rolling_fold(readings, fold or run_of_high(), name, chunk)


def reading_change_log(
    spark: SparkSession,
    data_dir: str,
    band: float = 1.0,
    rule: Callable[[], stepwise.Rule] | None = None,
    schema: str = f"{stepwise.READING_SCHEMA}, readings bigint",
) -> DataFrame:
    """Readings whose temperature moved by more than ``band`` since the last one kept, or what the caller's own rule gives."""
    by_time = ("ts", "broker_ts", "kafka_partition", "kafka_offset")
    return stepwise.apply_rule(inputs.readings(spark, data_dir), rule or (lambda: stepwise.ChangesOnly(band)), schema, by_time)


def sensor_quality_outputs(
    spark: SparkSession, data_dir: str, rule: Callable[[], stepwise.Rule] = stepwise.ByQuality
) -> DataFrame:
    """Each reading once for every named output that the rule sends it to."""
    return stepwise.apply_rule(inputs.readings(spark, data_dir), rule, f"{stepwise.READING_SCHEMA}, output string")


def run_quality_outputs(spark: SparkSession, data_dir: str, folder: str, rule: Callable[[], stepwise.Rule] = stepwise.ByQuality) -> None:
    """Writes each output to its own folder, ``output=<name>``."""
    sensor_quality_outputs(spark, data_dir, rule).write.partitionBy("output").parquet(folder)


def sensor_balanced_parts(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    """A plan that keeps each sensor whole and makes ``n`` parts as equal as the sensors allow."""
    return balance.balanced_parts(inputs.readings(spark, data_dir), n)


def run_balanced_parts(spark: SparkSession, data_dir: str, folder: str, n: int = 4) -> None:
    """Writes the readings in ``n`` parts by that plan."""
    balance.write_parts(inputs.readings(spark, data_dir), sensor_balanced_parts(spark, data_dir, n), folder)


def sensor_temperature_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Low, typical and high temperatures per sensor and day, and over each sensor's days, from stored daily summaries."""
    daily = stored(percentiles.daily_summaries(inputs.readings(spark, data_dir)), "daily_summaries")
    return percentiles.percentiles(daily.unionByName(percentiles.merged_summaries(daily)))


def latest_reading_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last-arriving reading of each sensor, whatever its timestamp."""
    return rolling.latest_per_sensor(inputs.readings_with_copies(spark, data_dir))


def count_window_sliding_mean(spark: SparkSession, data_dir: str, size: int = 10, slide: int = 2) -> DataFrame:
    """On every ``slide``-th reading of a sensor, the mean of its last ``size`` readings."""
    ranked = rolling.arrival_rank(*inputs.ordered_readings(spark, data_dir))
    return count_windows.sliding_count_mean(ranked, size, slide)


def count_window_tumbling_mean(spark: SparkSession, data_dir: str, size: int = 5) -> DataFrame:
    """Mean of each complete block of ``size`` consecutive readings per sensor."""
    ranked = rolling.arrival_rank(*inputs.ordered_readings(spark, data_dir))
    return count_windows.tumbling_count_mean(ranked, size)


def sensor_id_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading's id and its length in UTF-16 code units."""
    return inputs.readings(spark, data_dir).select(
        "kafka_partition", "kafka_offset", "id", utf16_length("id").alias("id_length")
    )


def id_temperature_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings projected to id and temperature."""
    return inputs.readings(spark, data_dir).select("kafka_partition", "kafka_offset", "id", "temperature")


def high_low_split(spark: SparkSession, data_dir: str, threshold: float = 30.0) -> DataFrame:
    """Every reading tagged ``all``, and again ``high`` or ``low`` by the threshold."""
    return routing.split_outputs(inputs.readings(spark, data_dir), threshold)


def high_low_connect_status(spark: SparkSession, data_dir: str, threshold: float = 30.0) -> DataFrame:
    """One status row per reading: a warning with the temperature, or ``normal``."""
    return routing.connect_status(inputs.readings(spark, data_dir), threshold)


def high_low_union(spark: SparkSession, data_dir: str, threshold: float = 30.0) -> DataFrame:
    """The high and low outputs merged back into one reading stream."""
    return routing.union_high_low(high_low_split(spark, data_dir, threshold))


def readings_shuffle(spark: SparkSession, data_dir: str, n: int = 8) -> DataFrame:
    """Readings spread evenly and at random over ``n`` partitions."""
    cols = ["kafka_partition", "kafka_offset", "id", "ts", "temperature"]
    return partitioning.spread_evenly(inputs.readings(spark, data_dir).select(*cols), n)


def readings_partition_by_sensor(spark: SparkSession, data_dir: str, n: int = 8) -> DataFrame:
    """Readings placed so that one sensor's readings share a partition, ``part`` in ``[0, n)``.

    The partitions are as equal as the sensors allow.
    """
    cols = ["kafka_partition", "kafka_offset", "id", "ts", "temperature"]
    readings = stored(inputs.readings(spark, data_dir).select(*cols), "readings")
    return partitioning.partition_by_sensor(readings, n, plan=balance.balanced_parts(readings, n))


def readings_single_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """All readings in one partition."""
    cols = ["kafka_partition", "kafka_offset", "id", "ts", "temperature"]
    return partitioning.single_partition(inputs.readings(spark, data_dir).select(*cols))


def per_task_index_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading's id tagged with the index of the task that mapped it."""
    readings = inputs.readings(spark, data_dir).select("kafka_partition", "kafka_offset", "id")
    return hooks.map_with_task_context(readings, hooks.tag_task_index, hooks.TASK_INDEX_SCHEMA)


def run_high_low_split(spark: SparkSession, data_dir: str, out: str, threshold: float = 30.0) -> None:
    """Write the ``all``, ``high`` and ``low`` outputs to their own folders in one pass."""
    write_table(high_low_split(spark, data_dir, threshold), out, ["output"])


def run_partition_by_sensor(spark: SparkSession, data_dir: str, out: str, n: int = 8) -> None:
    write_table(readings_partition_by_sensor(spark, data_dir, n), out, ["part"])


def run_single_partition(spark: SparkSession, data_dir: str, out: str) -> None:
    write_one_file(readings_single_partition(spark, data_dir), out)

