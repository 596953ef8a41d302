"""Holdings valued at the prices that were paid: stress windows and snapshot changes.

Prices come as the day-close table (``instrument_id, trade_date, value``, one
row per instrument and day).  Between two closes the earlier one stays in
force.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskweave.functions.dates import roll_to_monday
from riskweave.operators.positions import daily_sums

SNAPSHOT = ("portfolio_id", "as_of")


def price_moves(day_closes: DataFrame, windows: DataFrame) -> DataFrame:
    """Value changes after each window's start, of instruments with a value on it.

    Returns ``instrument_id``, ``stress_name``, ``day`` (the business day on
    which the change counts), ``move`` and ``opens``, true for an instrument's
    first change in the window.  A change needs only the close before it, so
    closes meet the windows by an equality join on days.
    """
    history = Window.partitionBy("instrument_id").orderBy("trade_date")
    changes = day_closes.select(
        "instrument_id", "trade_date",
        (F.col("value") - F.lag("value").over(history)).alias("move"),
        F.lag("trade_date").over(history).alias("previous"),
        F.min("trade_date").over(history).alias("first_day"))
    inside = F.when(F.date_add("start_date", 2) <= F.col("end_date"),
                    F.sequence(F.date_add("start_date", 1), F.date_sub("end_date", 1)))
    days = windows.select("stress_name", "start_date", F.explode(inside).alias("trade_date"))
    return changes.join(days, "trade_date").where("first_day <= start_date").select(
        "instrument_id", "stress_name", roll_to_monday(F.col("trade_date")).alias("day"), "move",
        (F.col("previous") <= F.col("start_date")).alias("opens"))


def stress_replay(latest: DataFrame, day_closes: DataFrame, windows: DataFrame) -> DataFrame:
    """What each snapshot's holdings would have gained or lost in each window.

    ``windows(stress_name, start_date, end_date)`` exclude their last day.  A
    holding is covered when it has a value on the first day and a close after
    it; the others are counted and left out.  The measures are null without
    any covered holding.
    """
    group = [*SNAPSHOT, "stress_name"]
    held = latest.select(*SNAPSHOT, "instrument_id", F.coalesce("quantity", F.lit(0.0)).alias("quantity"))
    moves = price_moves(day_closes, windows)
    daily = daily_sums(moves.withColumnRenamed("day", "date"), held, [*SNAPSHOT], ["stress_name"], "move").select(
        *group, F.col("date").alias("day"), F.col("pnl").alias("move"))
    opened = held.join(moves.where("opens").select("instrument_id", "stress_name"), "instrument_id")
    opened = opened.groupBy(*group).agg(F.count(F.lit(1)).alias("covered"))
    so_far = Window.partitionBy(*group).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    running = daily.withColumn("pnl", F.sum("move").over(so_far)).join(windows.select("stress_name", "end_date"), "stress_name")
    counts = F.col("day") < F.col("end_date")
    found = running.groupBy(*group).agg(
        F.min(F.when(counts, F.col("day"))).alias("first_move"),
        F.max_by("pnl", F.when(counts, F.col("day"))).alias("last_pnl"),
        F.min(F.when(counts, F.struct("pnl", "day"))).alias("worst")).join(opened, group)

    # The report has a row for every snapshot and window, whatever was covered.
    sizes = held.groupBy(*SNAPSHOT).agg(F.count(F.lit(1)).alias("holdings"))
    rows = sizes.crossJoin(windows.select("stress_name", "start_date", "end_date")).join(found, group, "left")
    # Until the first change the holdings stand at zero, from the first business day on.
    opening = roll_to_monday(F.col("start_date"))
    flat = F.struct(F.lit(0.0).alias("pnl"), opening.alias("day"))
    starts_flat = (F.col("covered") > 0) & (opening < F.col("end_date")) & (F.col("first_move").isNull() | (F.col("first_move") > opening))
    worst = F.least(F.col("worst"), F.when(starts_flat, flat))
    covered = F.coalesce("covered", F.lit(0))
    return rows.select(
        *group, covered.alias("covered"), (F.col("holdings") - covered).alias("uncovered"),
        F.coalesce("last_pnl", F.when(starts_flat, F.lit(0.0))).alias("final_pnl"),
        worst["pnl"].alias("worst_pnl"), worst["day"].alias("worst_date"))


def values_on(day_closes: DataFrame, wanted: DataFrame) -> DataFrame:
    """The value in force for each distinct row of ``wanted(instrument_id, date)``.

    A date before an instrument's first close takes that close; an instrument
    without closes has no row.
    """
    closes = day_closes.select("instrument_id", F.col("trade_date").alias("date"), "value", F.lit(False).alias("asked"))
    asked = wanted.distinct().select("instrument_id", "date", F.lit(None).cast("double").alias("value"), F.lit(True).alias("asked"))
    order = Window.partitionBy("instrument_id").orderBy("date", "asked")
    upto, after = order.rowsBetween(Window.unboundedPreceding, 0), order.rowsBetween(0, Window.unboundedFollowing)
    value = F.coalesce(F.last("value", ignorenulls=True).over(upto), F.first("value", ignorenulls=True).over(after))
    found = closes.unionByName(asked).withColumn("value", value)
    return found.where("asked and value is not null").select("instrument_id", "date", "value")


def explain_changes(latest: DataFrame, day_closes: DataFrame) -> DataFrame:
    """Each portfolio's change in value between successive snapshots, by cause.

    ``price_pnl`` is what the earlier holdings gained, ``trade_value`` what was
    bought less what was sold, at the later prices.  Instruments without any
    close add nothing and are counted in ``unpriced``.
    """
    dates = Window.partitionBy("portfolio_id").orderBy("as_of")
    snapshots = latest.select(*SNAPSHOT).distinct().select(
        *SNAPSHOT, F.lag("as_of").over(dates).alias("before"), F.lead("as_of").over(dates).alias("after"))
    quantity = F.coalesce("quantity", F.lit(0.0))
    side = lambda start, end, q0, q1: F.struct(
        F.col(start).alias("from_date"), F.col(end).alias("to_date"), q0.alias("q0"), q1.alias("q1"))
    sides = F.array(side("as_of", "after", quantity, F.lit(0.0)), side("before", "as_of", F.lit(0.0), quantity))
    pair = ["portfolio_id", "from_date", "to_date"]
    held = (
        latest.join(snapshots, [*SNAPSHOT]).select("portfolio_id", "instrument_id", F.inline(sides))
        .where("from_date is not null and to_date is not null")
        .groupBy(*pair, "instrument_id").agg(F.sum("q0").alias("q0"), F.sum("q1").alias("q1")))
    values = values_on(day_closes, held.select("instrument_id", F.explode(F.array("from_date", "to_date")).alias("date")))
    for date, name in (("from_date", "v0"), ("to_date", "v1")):
        held = held.join(values.select("instrument_id", F.col("date").alias(date), F.col("value").alias(name)),
                         ["instrument_id", date], "left")
    total = lambda value: F.coalesce(F.sum(value), F.lit(0.0))
    q0, q1, v0, v1 = (F.col(c) for c in ("q0", "q1", "v0", "v1"))
    return held.groupBy(*pair).agg(
        total(q0 * v0).alias("start_value"), total(q0 * (v1 - v0)).alias("price_pnl"),
        total((q1 - q0) * v1).alias("trade_value"), total(q1 * v1).alias("end_value"),
        F.count_if(v1.isNull()).alias("unpriced"))
