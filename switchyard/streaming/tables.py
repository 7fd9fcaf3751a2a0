"""Streams into stored tables: signal history, device status, run ledgers and the transfer-switch log.

Each micro-batch first adds its rows to a history stored by date. What follows from them (counts of a day,
run time of a day, totals of a day) is then worked out anew for the days that the batch touches, from all
rows of those days. So a late row takes its place whenever it comes, and the work of a batch doesn't grow with
the table. A batch that comes again after a restart finds its history rows stored and gives the same results.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from switchyard.operators.latest import first_by
from switchyard.operators.ledgers import fault_ledger, seed_fault_ledger
from switchyard.operators.ordered import SLICE, running_across, running_within, slice_of, slice_totals
from switchyard.operators.scoring import live_scores_of, score_slices
from switchyard.operators.sequences import OrderedRule
from switchyard.operators.widen import is_ats, is_mv, metric_value
from switchyard.sources import messages
from switchyard.sources.store import Store

TOPIC = "topic"
DELIVERY = ("topic_offset", "topic_partition")
CURRENTS = ("APhaseCurrent", "BPhaseCurrent", "CPhaseCurrent")


def read_stored(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """A stored Parquet table, or a folder where its files land, as a stream."""
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")  # as a pattern, the path may also be that of one file


def run_available(stream: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None]) -> None:
    """Give all rows that are there now to ``handle`` in micro-batches, and wait for the last."""
    stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).trigger(
        availableNow=True).start().awaitTermination()


def by_date(spark: SparkSession, path: str, column: str | Column = "event_time", unit: str = "day") -> Store:
    """A table partitioned by ``day`` or ``month``. A month makes fewer files of few rows, a day less work
    for a late row."""
    return Store(spark, path, F.date_format(column, {"day": "yyyy-MM-dd", "month": "yyyy-MM"}[unit]))


def store_signals(history: Store, compact_every: int = 20) -> Callable[[DataFrame, int], None]:
    """Micro-batches of signals into ``history``, copies (same ``seq`` and variable) once. The small files of a
    date are merged every ``compact_every`` batches."""

    def handle(batch: DataFrame, number: int) -> None:
        history.append(batch, TOPIC, number, once=["seq", "variable"])
        if number % compact_every == compact_every - 1:
            history.compact()

    return handle


def keep_messages(spark: SparkSession, root: str, assets: Callable[[], DataFrame], kinds: Sequence[str],
                  values: dict[str, Column], then: Callable[[DataFrame, int], None], unit: str) -> Callable[[DataFrame, int], None]:
    """Micro-batches of raw messages: invalid ones go to ``dead_letters``, those of known devices and of
    ``kinds`` to a history each. ``then`` gets the kept rows. ``values`` names more columns to keep. Every
    delivery is stored; :func:`deliveries_once` leaves one for each payload."""
    dead = by_date(spark, f"{root}/dead_letters", "received_at", unit)
    histories = {kind: by_date(spark, f"{root}/{kind}", unit=unit) for kind in kinds}

    def handle(batch: DataFrame, number: int) -> None:
        parsed = messages.parse_envelopes(batch).persist()
        try:
            dead.append(messages.dead_letters(parsed), TOPIC, number)
            known = parsed.where("is_valid").join(assets().select("device_id"), "device_id", "left_semi").select(
                "device_id", "kind", "event_time", *DELIVERY, F.sha2("payload", 256).alias("payload_key"),
                *[v.alias(n) for n, v in values.items()])
            for kind, history in histories.items():
                history.append(known.where(F.col("kind") == kind), TOPIC, number)
            then(known.where(F.col("kind").isin(*kinds)), number)
        finally:
            parsed.unpersist()

    return handle


def deliveries_once(rows: DataFrame) -> DataFrame:
    """One row for each payload: its first delivery."""
    return first_by(rows, ["payload_key"], DELIVERY)


def device_status(spark: SparkSession, root: str, assets: Callable[[], DataFrame], buckets: int = 8, unit: str = "day"):
    """Keep, for each device, the numbers of its readings and signals and their latest times in the table
    ``status``. Returns the handler of micro-batches and a function that reads the status of all assets."""
    daily = by_date(spark, f"{root}/daily", "day", unit)
    status = Store(spark, f"{root}/status", F.pmod(F.xxhash64("device_id"), F.lit(buckets)))
    counts, times = ("readings", "signals"), ("last_reading_time", "last_signal_time")
    histories = {kind: by_date(spark, f"{root}/{kind}", unit=unit) for kind in ("YC", "YX")}

    def update(rows: DataFrame, number: int) -> None:
        days = histories["YC"].parts_of(rows)
        kept = [h.read(days) for h in histories.values()]
        now = deliveries_once(kept[0].unionByName(kept[1])).groupBy("device_id", F.to_date("event_time").alias("day")).agg(
            *[F.count_if(F.col("kind") == k).alias(n) for k, n in zip(histories, counts)],
            *[F.max(F.when(F.col("kind") == k, F.col("event_time"))).alias(n) for k, n in zip(histories, times)])
        now = now.persist()
        # The status grows by what these days have more than before. It is written first: if the batch
        # comes again, the days are still as they were, or the status is done.
        before = daily.read(days)
        less = None if before is None else before.select("device_id", "day", *[(-F.col(c)).alias(c) for c in counts], *times)
        more = (now if less is None else now.unionByName(less)).drop("day")
        parts = status.parts_of(more)
        old = status.read(parts)
        total = (more if old is None else more.unionByName(old)).groupBy("device_id").agg(
            *[F.sum(c).alias(c) for c in counts], *[F.max(t).alias(t) for t in times])
        status.replace(total, parts, TOPIC, number)
        daily.replace(now, days, TOPIC, number)
        now.unpersist()

    def read() -> DataFrame:
        devices = assets().select("device_id", "asset_type")
        known = status.read()
        if known is None:
            known = devices.limit(0).selectExpr("device_id", *[f"0L AS {c}" for c in counts],
                                                *[f"timestamp(null) AS {t}" for t in times])
        joined = devices.join(known, "device_id", "left")
        return joined.select("device_id", "asset_type", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts], *times)

    return keep_messages(spark, root, assets, list(histories), {}, update, unit), read


def _minutes(start: Column, end: Column) -> Column:
    return F.floor((F.unix_micros(end) - F.unix_micros(start)) / 60_000_000)


def run_stretches(readings: DataFrame) -> DataFrame:
    """Run and down minutes between the readings of one device and day, with what the neighbouring days
    need: the first and last reading and the first gap. ``m`` is a reading's mean current."""
    order = ["event_time", *DELIVERY]
    rows = readings.withColumn("day", F.to_date("event_time"))
    following = F.lead("event_time").over(Window.partitionBy("device_id", "day").orderBy(*order))
    rows = rows.withColumn("gap", _minutes(F.col("event_time"), following))
    first, last = F.struct("event_time", "m", "gap"), F.struct("event_time", "m")
    return rows.groupBy("device_id", "day").agg(
        F.min_by(first, F.struct(*order)).alias("first"), F.max_by(last, F.struct(*order)).alias("last"),
        F.coalesce(F.sum(F.when(F.col("m") >= 1, F.col("gap"))), F.lit(0)).alias("run"),
        F.coalesce(F.sum(F.when(F.col("m") < 1, F.col("gap"))), F.lit(0)).alias("down"))


def join_stretches(days: DataFrame) -> DataFrame:
    """The yearly ledgers that days lead to: run and down minutes by quarter, the last state (0 running) and
    current. A year's first reading runs only above 1 A."""
    year = Window.partitionBy("device_id", "year").orderBy("day")
    rows = days.withColumn("year", F.year("day"))
    rows = rows.withColumn("out", F.coalesce(_minutes(F.col("last.event_time"), F.lead("first.event_time").over(year)), F.lit(0)))
    alone = F.col("first.gap").isNull()
    stands = (F.row_number().over(year) == 1) & (F.col("first.m") == 1)
    runs = (F.col("last.m") >= 1) & ~(stands & alone)
    moved = F.when(stands, F.coalesce("first.gap", F.lit(0))).otherwise(0)
    rows = rows.select("device_id", "year", "day", F.quarter("day").alias("q"), runs.alias("runs"), F.col("last.m").alias("m"),
                       (F.col("run") - moved + F.when(runs, F.col("out")).otherwise(0)).alias("run_min"),
                       (F.col("down") + moved + F.when(runs, 0).otherwise(F.col("out"))).alias("down_min"))
    sums = [F.coalesce(F.sum(F.when(F.col("q") == q, F.col(c))), F.lit(0)).cast("long").alias(f"{c}_q{q}")
            for q in (1, 2, 3, 4) for c in ("run_min", "down_min")]
    return rows.groupBy("device_id", "year").agg(
        *sums, F.max_by(F.when(F.col("runs"), 0).otherwise(1), "day").cast("int").alias("status"),
        F.max_by("m", "day").alias("last_current"))


def yearly_run_ledger(spark: SparkSession, root: str, assets: Callable[[], DataFrame], unit: str = "day"):
    """Keep the yearly run ledger of every MV device from its reading messages. Returns the handler of
    micro-batches and the ledger's table."""
    history = by_date(spark, f"{root}/YC", unit=unit)
    days = by_date(spark, f"{root}/days", "day", unit)
    ledger = Store(spark, f"{root}/ledger", F.col("year"))
    current = [metric_value(F.col("params"), wire) for wire in CURRENTS]

    def update(rows: DataFrame, number: int) -> None:
        touched = history.parts_of(rows)
        days.replace(run_stretches(deliveries_once(history.read(touched))), touched, TOPIC, number)
        years = {d[:4] for d in touched}
        ledger.replace(join_stretches(days.read([d for d in days.parts() if d[:4] in years])), years, TOPIC, number)

    def mv() -> DataFrame:
        return assets().where(is_mv(F.col("asset_type")))

    return keep_messages(spark, root, mv, ["YC"], {"m": (current[0] + current[1] + current[2]) / 3}, update, unit), ledger


TOTALS = ("run_hours", "down_hours", "off_count", "on_count")


def _gains(variable: Column, value: Column, start: Column, end: Column) -> list[Column]:
    """What a row adds to the totals, from the value before it and the time since."""
    hours = (F.unix_micros(end) - F.unix_micros(start)) / 3.6e9
    rules = (("ATSQuickBreak", 0, hours), ("ATSQuickBreak", 1, hours), ("ATSSwitchPosition", 0, F.lit(1)),
             ("ATSSwitchPosition", 1, F.lit(1)))
    return [F.when((variable == name) & (value == state), gain).otherwise(0).cast("double" if "hours" in total else "long")
            .alias(total) for total, (name, state, gain) in zip(TOTALS, rules)]


def switch_log(spark: SparkSession, root: str, assets: Callable[[], DataFrame], unit: str = "day"):
    """Log the signals of transfer switches with running totals per device and variable. Returns the
    handler of micro-batches and functions that read the log and the current totals.

    A day's rows are stored with the totals of that day alone. What earlier days add is one number per day,
    so a late row rewrites its own day only."""
    history, log, days = (by_date(spark, f"{root}/{n}", unit=unit) for n in ("events", "log", "days"))
    keys = ["device_id", "variable"]

    def update(batch: DataFrame, number: int) -> None:
        switches = assets().where(is_ats(F.col("asset_type"))).select("device_id")
        rows = batch.where(F.col("value").isNotNull()).join(F.broadcast(switches), "device_id", "left_semi").select(
            *keys, "event_time", "seq", "value")
        history.append(rows, TOPIC, number, once=["seq", "variable"])
        touched = history.parts_of(rows)
        if not touched:
            return
        order = Window.partitionBy(*keys, F.to_date("event_time")).orderBy("event_time", "seq")
        gains = _gains(F.col("variable"), F.lag("value").over(order), F.lag("event_time").over(order), F.col("event_time"))
        found = history.read(touched).select(*keys, "event_time", "seq", "value", *gains)
        found = found.select(*keys, "event_time", "seq", "value", *[F.sum(t).over(order).alias(t) for t in TOTALS])
        log.replace(found, touched, TOPIC, number)
        end = F.struct("event_time", "seq")
        days.replace(log.read(touched).groupBy(*keys, F.to_date("event_time").alias("day")).agg(
            F.min("event_time").alias("start"), F.max("event_time").alias("event_time"), F.max_by("value", end).alias("value"),
            *[F.max_by(t, end).alias(t) for t in TOTALS]), touched, TOPIC, number)

    def before_days() -> DataFrame:
        """What each day begins with: all earlier days and the gap up to its first row."""
        order = Window.partitionBy(*keys).orderBy("day")
        gaps = _gains(F.col("variable"), F.lag("value").over(order), F.lag("event_time").over(order), F.col("start"))
        rows = days.read().select("*", F.struct(*gaps).alias("gap"))
        earlier = order.rowsBetween(Window.unboundedPreceding, -1)
        return rows.select(*keys, "day", *[
            (F.coalesce(F.sum(t).over(earlier), F.lit(0)) + F.sum(f"gap.{t}").over(order)).alias(f"before_{t}") for t in TOTALS],
            *TOTALS)

    def read_log() -> DataFrame:
        before = before_days().drop(*TOTALS)
        return log.read().withColumn("day", F.to_date("event_time")).join(before, [*keys, "day"]).select(
            *keys, "event_time", "seq", "value", *[(F.col(t) + F.col(f"before_{t}")).alias(t) for t in TOTALS])

    def read_totals() -> DataFrame:
        return before_days().groupBy(*keys).agg(*[
            F.max_by(F.col(t) + F.col(f"before_{t}"), "day").alias(t) for t in TOTALS])

    return update, read_log, read_totals


def keep_by_date(spark: SparkSession, root: str, job: Callable[[DataFrame], DataFrame], once: Sequence[str] = ("seq",),
                 column: str | Column = "event_time", result: str = "period", unit: str = "month"):
    """Keep the result of a job whose rows each come from the rows of one ``unit`` alone, such as a monthly
    ledger. ``result`` names the column with the date of a result row. Rows without a time are left out. Returns the handler of
    micro-batches and the result's table."""
    history = by_date(spark, f"{root}/rows", column, unit)
    kept = Store(spark, f"{root}/result", F.substring(F.col(result).cast("string"), 1, {"day": 10, "month": 7}[unit]))

    def handle(batch: DataFrame, number: int) -> None:
        rows = batch.where(history.part.isNotNull())
        history.append(rows, TOPIC, number, once=once)
        touched = history.parts_of(rows)
        kept.replace(job(history.read(touched)), touched, TOPIC, number)

    return handle, kept


def keep_fault_ledger(spark: SparkSession, root: str, devices: Callable[[], DataFrame], variable: str, first: str, last: str):
    """Keep the monthly fault ledger of ``devices`` for the months ``first`` to ``last``, from the status signal
    ``variable``. Returns the handler of micro-batches and a function that reads the ledger."""
    def seed() -> DataFrame:
        return seed_fault_ledger(devices().select("device_id"), first, last)

    def settle(signals: DataFrame) -> DataFrame:
        months = signals.select(F.date_format("event_time", "yyyy-MM").alias("period")).distinct()
        return fault_ledger(signals, seed().join(months, "period", "left_semi"), variable)

    handle, kept = keep_by_date(spark, root, settle)

    def read() -> DataFrame:
        settled = kept.read()
        if settled is None:
            return seed()
        return settled.unionByName(seed().join(settled, ["device_id", "period"], "left_anti"))

    return lambda batch, number: handle(batch.where(F.col("variable") == variable), number), read


def keep_in_order(spark: SparkSession, root: str, rule: OrderedRule, unit: str = "day"):
    """Keep the rows of ``rule`` in order although they come in any. A day's rows are stored with what runs
    along them within that day, and each day with what it passes on, so a late row rewrites its own day only.
    Returns the handler of micro-batches and a function that reads the result (None before the first batch)."""
    history = by_date(spark, f"{root}/rows", rule.order[0], unit)
    ordered, days = (by_date(spark, f"{root}/{n}", SLICE, unit) for n in ("ordered", "days"))

    def handle(batch: DataFrame, number: int) -> None:
        rows = batch.where(rule.takes & F.col(rule.order[0]).isNotNull())
        history.append(rows, TOPIC, number, once=rule.identity)
        touched = history.parts_of(rows)
        found = history.read(touched).withColumn(SLICE, slice_of(F.col(rule.order[0])))
        ordered.replace(running_within(found, rule.keys, rule.order, rule.specs), touched, TOPIC, number)
        days.replace(slice_totals(found, rule.keys, rule.order, rule.specs), touched, TOPIC, number)

    def read() -> DataFrame | None:
        totals = days.read()
        return None if totals is None else rule.finish(running_across(ordered.read(), totals, rule.keys, rule.specs))

    return handle, read


def keep_live_scores(spark: SparkSession, root: str, unit: str = "day"):
    """Keep the live health score of every device from its catalogued signals (``device_id, event_time, seq,
    variable, value, level``). Returns the handler of micro-batches and a function that reads the scores (None
    before the first batch); it reads one row per device and day."""
    order = ["event_time", "seq", "variable"]
    history, days = by_date(spark, f"{root}/signals", unit=unit), by_date(spark, f"{root}/days", SLICE, unit)

    def handle(batch: DataFrame, number: int) -> None:
        rows = batch.where("level IS NOT NULL AND value IS NOT NULL AND event_time IS NOT NULL").select(
            "device_id", *order, "value", "level")
        history.append(rows, TOPIC, number, once=["seq", "variable"])
        touched = history.parts_of(rows)
        found = history.read(touched).withColumn(SLICE, slice_of(F.col("event_time")))
        days.replace(score_slices(found, ["device_id"], order), touched, TOPIC, number)

    def read() -> DataFrame | None:
        slices = days.read()
        return None if slices is None else live_scores_of(slices, ["device_id"])

    return handle, read
