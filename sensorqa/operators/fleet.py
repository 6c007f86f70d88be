"""Faults that show only against the rest of the fleet: drift, shared outages, spread of faults, late data and batteries."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sensorqa.functions.rules import is_invalid, with_clean_moisture, with_dropout_flag
from sensorqa.functions.timecols import epoch_micros, utc_day
from sensorqa.operators.cadence import EARLIEST
from sensorqa.operators.carry import carried
from sensorqa.operators.health import HOUR_MICROS
from sensorqa.operators.links import linked_groups
from sensorqa.operators.runs import frozen_flag_column, temperature_runs

FAULT_FLAGS = {"invalid_moisture_probes": "invalid_moisture_flag", "battery_dropout_probes": "battery_dropout_flag",
               "frozen_temp_probes": "frozen_temp_flag"}
LATENESS_LIMITS = (600, 3600, 21_600, 86_400, 259_200, 604_800)


def _since(df: DataFrame, earliest: str, time: str = "timestamp_utc") -> DataFrame:
    return df.where(F.col(time) >= F.lit(earliest).cast("timestamp"))


def _twice_median(value: Column, over: WindowSpec | None = None) -> Column:
    """Twice the exact median of whole numbers, which is a whole number too."""
    median = F.percentile(value, F.lit(0.5))
    return ((median if over is None else median.over(over)) * 2).cast("long")


def temperature_drift(hourly: DataFrame, slack: Decimal = Decimal("0.25"), alarm: Decimal = Decimal("6"), earliest: str = EARLIEST) -> DataFrame:
    """Stretches in which a probe's temperature slowly leaves its usual distance from the fleet.

    ``hourly`` holds hourly means per probe.  What a mean exceeds, beside the
    fleet's median and the probe's own habit at that hour of the day, is summed up
    less ``slack`` per hour and never below 0; a sum beyond ``alarm`` is a drift.
    The sum equals the running total less its lowest value so far, so it needs no
    loop.  A probe has one row per hour, whatever it sends.

    Numbers are whole quarters of a millionth of a degree, so nothing is rounded.
    """
    rows = _since(hourly.where(F.col("mean_temp_c").isNotNull()), earliest, "hour_utc").select(
        "probe_id", "hour_utc", (F.col("mean_temp_c") * 1_000_000).cast("long").alias("mean"))
    rows = rows.withColumn("offset", F.col("mean") * 2 - _twice_median(F.col("mean"), Window.partitionBy("hour_utc")))
    clock = F.pmod(F.floor(epoch_micros(rows, "hour_utc") / HOUR_MICROS), F.lit(24))
    rows = rows.withColumn("clock", clock).withColumn(
        "excess", F.col("offset") * 2 - _twice_median(F.col("offset"), Window.partitionBy("probe_id", "clock")))

    free = int(slack * 4_000_000)
    sides = F.array(F.struct(F.lit("up").alias("direction"), (F.col("excess") - free).alias("by")),
                    F.struct(F.lit("down").alias("direction"), (-F.col("excess") - free).alias("by")))
    in_time = Window.partitionBy("probe_id", "direction").orderBy("hour_utc").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = rows.select("probe_id", "hour_utc", F.inline(sides)).withColumn("total", F.sum("by").over(in_time))
    sums = sums.withColumn("sum", F.col("total") - F.least(F.lit(0), F.min("total").over(in_time)))
    sums = sums.withColumn("series", F.count_if(F.col("sum") == 0).over(in_time)).where("sum > 0")
    drifts = sums.groupBy("probe_id", "direction", "series").agg(
        F.min("hour_utc").alias("start_utc"), F.max("hour_utc").alias("end_utc"), F.count(F.lit(1)).alias("hours"), F.max("sum").alias("peak"))
    return drifts.where(F.col("peak") > int(alarm * 4_000_000)).select(
        "probe_id", "direction", "start_utc", "end_utc", "hours",
        ((F.col("peak") * 25).cast("decimal(18,0)") * F.lit(Decimal("0.00000001"))).cast("decimal(18,8)").alias("peak"))


def lost_hours(raw: DataFrame, earliest: str = EARLIEST) -> DataFrame:
    """``(probe_id, hour)`` for each hour between a probe's first and last reading in which it measured nothing."""
    recent = _since(raw, earliest)
    measured = F.max(F.col("raw_moisture_pct").isNotNull() | F.col("raw_temp_c").isNotNull())
    seen = recent.groupBy("probe_id", F.floor(epoch_micros(recent, "timestamp_utc") / HOUR_MICROS).alias("hour")).agg(measured.alias("measured"))
    hours = seen.groupBy("probe_id").agg(F.min("hour").alias("a"), F.max("hour").alias("z")).select("probe_id", F.explode(F.sequence("a", "z")).alias("hour"))
    return hours.join(seen.where("measured").select("probe_id", "hour"), ["probe_id", "hour"], "left_anti")


def similar_sets(sets: DataFrame, percent: int, least: int) -> DataFrame:
    """Pairs ``(a, b)`` of ``sets(id, items)`` that share ``least`` items and ``percent`` of the items either holds.

    Similar sets must share one of their rarest items, so only sets that do are
    compared: of ``n`` items, all but the share that two similar sets have in
    common at least.
    """
    count = F.size("items")
    needed = F.greatest(F.floor((count * percent + 99) / 100), F.lit(least)).cast("int")
    sets = sets.where(count >= least).withColumns({"n": count, "rarest": count - needed + 1})
    items = sets.select("id", F.explode("items").alias("item"))
    common = items.groupBy("item").agg(F.count(F.lit(1)).alias("seen"))
    ordered = items.join(common, "item").groupBy("id").agg(F.array_sort(F.collect_list(F.struct("seen", "item"))).alias("by_rarity"))
    rare = sets.join(ordered, "id").select("id", "n", F.explode(F.slice("by_rarity", F.lit(1), F.col("rarest"))["item"]).alias("item"))
    other = rare.select("item", F.col("id").alias("b"), F.col("n").alias("m"))
    sized = (F.col("n") * 100 >= F.col("m") * percent) & (F.col("m") * 100 >= F.col("n") * percent)
    pairs = rare.join(other, "item").where((F.col("id") < F.col("b")) & sized).select(F.col("id").alias("a"), "b").distinct()
    pairs = pairs.join(sets.select(F.col("id").alias("a"), F.col("items").alias("x")), "a").join(sets.select(F.col("id").alias("b"), F.col("items").alias("y")), "b")
    both = F.size(F.array_intersect("x", "y"))
    return pairs.where((both >= least) & (both * 100 >= (F.size("x") + F.size("y") - both) * percent)).select("a", "b")


def shared_outages(raw: DataFrame, min_hours: int = 3, percent: int = 60, earliest: str = EARLIEST) -> DataFrame:
    """Probes that keep losing the same hours, in groups.

    Probes are linked when they lost at least ``min_hours`` hours together and
    these are ``percent`` of the hours that either lost.  Probes that lost exactly
    the same hours, as behind one broken gateway, are compared as one.
    """
    lost = lost_hours(raw, earliest).groupBy("probe_id").agg(F.sort_array(F.collect_list("hour")).alias("items")).where(F.size("items") >= min_hours)
    alike = lost.groupBy("items").agg(F.min("probe_id").alias("id"))
    probes = lost.join(alike, "items").checkpoint()
    links = similar_sets(probes.where("id = probe_id").select("id", "items"), percent, min_hours)
    linked = linked_groups(links).select(F.col("node").alias("id"), "group")
    members = probes.join(linked, "id", "left").select("probe_id", F.coalesce("group", "id").alias("group_id"), "items")
    groups = members.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_probes")).where("group_probes > 1")
    per_hour = members.select("group_id", F.explode("items").alias("hour")).groupBy("group_id", "hour").agg(F.count(F.lit(1)).alias("probes"))
    common = per_hour.join(groups, "group_id").groupBy("group_id").agg(F.count_if(F.col("probes") == F.col("group_probes")).alias("common_hours"))
    return members.join(groups, "group_id").join(common, "group_id").select(
        "probe_id", "group_id", "group_probes", F.size("items").cast("long").alias("lost_hours"), "common_hours")


def affected_probes(raw: DataFrame, days: int = 7, earliest: str = EARLIEST) -> DataFrame:
    """Per day, how many probes reported and how many had each fault, on that day and over ``days`` days up to it.

    Everything is counted from one row per probe and day.
    """
    rows = with_dropout_flag(with_clean_moisture(temperature_runs(raw, whole_rows=True).rows)).withColumn("frozen_temp_flag", frozen_flag_column()).withColumn(
        "invalid_moisture_flag", is_invalid("raw_moisture_pct", "clean_moisture_pct"))
    recent = _since(rows, earliest)
    daily = recent.groupBy("probe_id", utc_day(recent, "timestamp_utc").alias("day")).agg(*[F.max(f).alias(f) for f in FAULT_FLAGS.values()])
    daily = daily.select("probe_id", "day", *FAULT_FLAGS.values(), F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("ago"))
    reach = daily.groupBy("probe_id", F.date_add("day", F.col("ago")).alias("day")).agg(
        F.min("ago").alias("ago"), *[F.max(f).alias(f) for f in FAULT_FLAGS.values()],
        *[F.max(F.col(f) & (F.col("ago") == 0)).alias(f"today_{f}") for f in FAULT_FLAGS.values()])
    counts = reach.groupBy("day").agg(
        F.count_if(F.col("ago") == 0).alias("reporting_probes"), *[F.count_if(f"today_{f}").alias(n) for n, f in FAULT_FLAGS.items()],
        F.count(F.lit(1)).alias(f"reporting_probes_{days}d"), *[F.count_if(f).alias(f"{n}_{days}d") for n, f in FAULT_FLAGS.items()])
    # Days after the last reading see it too, but are not asked for; days without any probe in reach are.
    span = _since(raw, earliest).agg(F.min("timestamp_utc").alias("a"), F.max("timestamp_utc").alias("z")).where("a is not null")
    calendar = span.select(F.explode(F.sequence(utc_day(span, "a"), utc_day(span, "z"))).alias("day"))
    return calendar.join(counts, "day", "left").select("day", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts.columns[1:]])


def lateness_profile(raw: DataFrame, limits: tuple[int, ...] = LATENESS_LIMITS, earliest: str = EARLIEST, cell_ids: int = 1_000_000) -> DataFrame:
    """How many readings and probes arrive later than each limit (seconds), behind the newest reading of their probe."""
    recent = _since(raw, earliest)
    at = epoch_micros(recent, "timestamp_utc")
    rows = carried(recent.select("probe_id", "ingestion_id", at.alias("at")), {"newest": F.col("at")}, F.col("ingestion_id"), cell_ids, earlier_only=True)
    delay = F.col("newest") - F.col("at")
    # One row per probe and longest limit exceeded; a limit counts all rows that exceed a longer one.
    passed = F.size(F.filter(F.array(*[F.lit(s) for s in sorted(limits)]), lambda s: delay > s.cast("long") * 1_000_000))
    late = rows.withColumn("passed", passed).where("passed > 0").groupBy("probe_id", "passed").agg(F.count(F.lit(1)).alias("rows"))
    late = late.select("probe_id", "rows", F.explode(F.slice(F.array(*[F.lit(s) for s in sorted(limits)]), F.lit(1), F.col("passed"))).alias("limit_s"))
    counts = late.groupBy("limit_s").agg(F.sum("rows").alias("late_rows"), F.count_distinct("probe_id").alias("late_probes"))
    every = raw.sparkSession.createDataFrame([(s,) for s in limits], "limit_s int")
    return every.join(counts, "limit_s", "left").select(F.col("limit_s").cast("long").alias("limit_s"), *[
        F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("late_rows", "late_probes")])


def battery_plan(clean: DataFrame, change: Decimal = Decimal("0.50"), low: Decimal = Decimal("2.80"), earliest: str = EARLIEST) -> DataFrame:
    """How fast each probe's present battery drains, and the days until its level line reaches ``low``.

    A day's level is its median voltage.  A battery's life starts on the latest day
    whose level is ``change`` above the day before it, or on the first day.  With
    fewer than three days no line is fitted.
    """
    recent = _since(clean, earliest)
    levels = recent.groupBy("probe_id", utc_day(recent, "timestamp_utc").alias("day")).agg(
        (_twice_median((F.col("battery_v") * 100).cast("long")) * 5).alias("level"))  # millivolts
    in_time = Window.partitionBy("probe_id").orderBy("day")
    fresh = F.col("level") - F.lag("level").over(in_time) >= int(change * 1000)
    levels = levels.withColumn("fresh", F.when(fresh, F.col("day")))
    start = F.coalesce(F.max("fresh").over(Window.partitionBy("probe_id")), F.min("day").over(Window.partitionBy("probe_id")))
    life = levels.withColumn("life_start", start).where("day >= life_start").withColumn("x", F.datediff("day", "life_start").cast("long"))
    sums = life.groupBy("probe_id", "life_start").agg(
        F.count(F.lit(1)).alias("n"), F.max("day").alias("last_day"), F.max_by("level", "day").alias("last_level"), F.max("x").alias("last_x"),
        F.sum("x").alias("x"), F.sum("level").alias("y"), F.sum(F.col("x") * F.col("x")).alias("xx"), F.sum(F.col("x") * F.col("level")).alias("xy"))
    # The fitted line in whole numbers: it falls ``fall / run`` a day, and lies ``above / (n * run)`` over ``low`` on the last day.
    exact = lambda c: F.expr(c).cast("decimal(18,0)")
    line = sums.withColumns({"run": exact("n * xx - x * x"), "fall": exact("x * y - n * xy")})
    over = (exact("y") - exact("n") * int(low * 1000)) * F.col("run") - F.col("fall") * exact("n * last_x - x")
    fitted, above = F.col("n") >= 3, over.cast("double")
    left = F.when(fitted & (over <= 0), F.lit(0.0)).when(fitted & (F.col("fall") > 0), above / (F.col("n") * F.col("fall")).cast("double"))
    slope = F.when(fitted, -F.col("fall").cast("double") / F.col("run").cast("double") / 1000)
    level = (F.col("last_level").cast("decimal(8,0)") * F.lit(Decimal("0.001"))).cast("decimal(5,3)")
    return line.select("probe_id", "life_start", F.col("n").alias("level_days"), "last_day", level.alias("last_level_v"),
                       slope.alias("slope_v_per_day"), left.alias("days_left"))
