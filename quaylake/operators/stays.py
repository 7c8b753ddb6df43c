"""Analytics over berthing stays, the half-open intervals
[data_atracacao, data_desatracacao) of rows where both are set and the end
is after the start."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timeparts import hours_between, seconds_between
from ..session import stored
from ..sources import tables
from .prefix import running_total

START, END = "data_atracacao", "data_desatracacao"


def stays(berthing: DataFrame, *cols: str) -> DataFrame:
    return (berthing.where(F.col(START).isNotNull() & F.col(END).isNotNull() & (F.col(END) > F.col(START)))
            .select("id_atracacao", *cols, F.col(START).alias("start"), F.col(END).alias("end")))


def _days(start: F.Column, end: F.Column) -> F.Column:
    """Calendar days a stay touches (the day of its end only when it ends after midnight)."""
    last = F.to_date(end - F.expr("INTERVAL 1 MICROSECOND"))
    return F.sequence(F.to_date(start), last, F.expr("INTERVAL 1 DAY"))


def berth_occupancy_daily_df(berthing: DataFrame) -> DataFrame:
    # A stay becomes one row per calendar day it covers (bounded by its
    # length); the per-day sums are partial aggregates.
    s = stays(berthing, "id_berco").where(F.col("id_berco").isNotNull())
    per_day = s.select("id_berco", "start", "end", F.explode(_days(F.col("start"), F.col("end"))).alias("day"))
    day_start = F.col("day").cast("timestamp_ntz")
    day_end = F.date_add("day", 1).cast("timestamp_ntz")
    lo = F.greatest(F.col("start"), day_start)
    hi = F.least(F.col("end"), day_end)
    hours = hours_between(lo, hi)
    return (per_day.select("id_berco", "day", hours.alias("h")).where(F.col("h") > 0)
            .groupBy("id_berco", "day")
            .agg(F.sum("h").alias("occupied_hours"), F.count(F.lit(1)).alias("n_stays")))


def berth_occupancy_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Hours each berth is occupied on each calendar day, stays split across days."""
    return berth_occupancy_daily_df(tables.berthing_fact(spark, folder))


BERTH_OCCUPANCY_DAILY_SQL = """
WITH s AS (SELECT id_berco, data_atracacao AS st, data_desatracacao AS en FROM berthing_fact
           WHERE data_atracacao IS NOT NULL AND data_desatracacao IS NOT NULL
             AND data_desatracacao > data_atracacao AND id_berco IS NOT NULL),
d AS (SELECT id_berco, st, en,
             unnest(generate_series(CAST(st AS DATE), CAST(en AS DATE), INTERVAL 1 DAY)) AS dday FROM s),
h AS (SELECT id_berco, CAST(dday AS DATE) AS day,
             (epoch(least(en, CAST(dday AS DATE) + INTERVAL 1 DAY)) - epoch(greatest(st, CAST(dday AS TIMESTAMP)))) / 3600.0 AS h
      FROM d)
SELECT id_berco, day, sum(h) AS occupied_hours, count(*) AS n_stays FROM h WHERE h > 0 GROUP BY ALL
"""


def concurrent_berthings_peak_df(berthing: DataFrame) -> DataFrame:
    """Per port: the largest number of stays open at one instant and the
    first instant it is reached (always a stay start)."""
    s = stays(berthing, "porto_atracacao")
    # +1 at each start and -1 at each end, combined per (port, instant): the
    # count open at instant t (ends are exclusive) is the running total of
    # the net changes up to and including t.
    events = (s.select("porto_atracacao", F.col("start").alias("t"), F.lit(1).alias("d"))
              .unionByName(s.select("porto_atracacao", F.col("end").alias("t"), F.lit(-1).alias("d")))
              .groupBy("porto_atracacao", "t").agg(F.sum("d").cast("long").alias("d")))
    port = "__port"
    # NULL is a port of its own: give it a non-NULL grouping value for the
    # range partitioning and joins, kept apart by a flag.
    keyed = events.withColumn(port, F.struct(F.col("porto_atracacao").isNull().alias("n"),
                                             F.coalesce("porto_atracacao", F.lit("")).alias("v")))
    counted = running_total(keyed, port, "t", "d", "open")
    return (counted.groupBy(port)
            .agg(F.max("open").alias("peak"),
                 F.min_by("t", F.struct((-F.col("open")).alias("o"), F.col("t").alias("t"))).alias("first_at"))
            .select(F.when(~F.col(f"{port}.n"), F.col(f"{port}.v")).alias("porto_atracacao"),
                    "peak", "first_at"))


def concurrent_berthings_peak(spark: SparkSession, folder: str) -> DataFrame:
    """The most vessels berthed at once in each port, and when that first happened."""
    return concurrent_berthings_peak_df(tables.berthing_fact(spark, folder))


CONCURRENT_BERTHINGS_PEAK_SQL = """
WITH s AS (SELECT porto_atracacao, data_atracacao AS st, data_desatracacao AS en FROM berthing_fact
           WHERE data_atracacao IS NOT NULL AND data_desatracacao IS NOT NULL
             AND data_desatracacao > data_atracacao),
e AS (SELECT porto_atracacao, t, sum(d) AS d FROM (
        SELECT porto_atracacao, st AS t, 1 AS d FROM s UNION ALL SELECT porto_atracacao, en, -1 FROM s)
      GROUP BY ALL),
r AS (SELECT porto_atracacao, t,
             sum(d) OVER (PARTITION BY porto_atracacao ORDER BY t
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS open FROM e)
SELECT porto_atracacao, CAST(max(open) AS BIGINT) AS peak, arg_min(t, [-open, epoch(t)]) AS first_at
FROM r GROUP BY ALL
"""


def berth_overlap_conflicts_df(berthing: DataFrame) -> DataFrame:
    """Pairs of stays at the same berth that overlap: id_berco, id_a < id_b,
    overlap_hours.

    Time is cut into buckets of 1, 2, 4, ... days. A stay lies in the one or
    two buckets it touches at the first width above its own length, so even a
    stay that a mistyped year makes centuries long is two rows at most. The
    later of two overlapping stays starts inside the earlier one, and so in
    one of its buckets: each stay's start is looked up at every width in use
    (about twenty at most), and each pair is found once. The join is on
    (berth, width, bucket); Spark splits a partition that a busy berth makes
    too large."""
    first, last = F.unix_date(F.to_date("start")), F.unix_date(F.to_date("end"))
    s = (stays(berthing, "id_berco").where(F.col("id_berco").isNotNull())
         .withColumn("first_day", first).withColumn("last_day", last)
         .withColumn("width", F.when(last > first, F.length(F.bin(last - first))).otherwise(0)))
    widths = sorted(r[0] for r in s.select("width").distinct().collect())  # one small number per power of two
    touched = F.array_distinct(F.array(F.expr("shiftright(first_day, width)"), F.expr("shiftright(last_day, width)")))
    a = s.select("id_berco", "width", F.explode(touched).alias("bucket"),
                 F.col("id_atracacao").alias("id_a"), F.col("start").alias("a_start"), F.col("end").alias("a_end"))
    b = (s.select("id_berco", "first_day", F.explode(F.array(*[F.lit(w) for w in widths]).cast("array<int>")).alias("width"),
                  F.col("id_atracacao").alias("id_b"), F.col("start").alias("b_start"), F.col("end").alias("b_end"))
         .withColumn("bucket", F.expr("shiftright(first_day, width)")))
    # b is the stay with the later start (ties by id); it overlaps a when it starts before a ends.
    cond = ((a["id_berco"] == b["id_berco"]) & (a["width"] == b["width"]) & (a["bucket"] == b["bucket"])
            & (a["id_a"] != b["id_b"])
            & ((a["a_start"] < b["b_start"]) | ((a["a_start"] == b["b_start"]) & (a["id_a"] < b["id_b"])))
            & (b["b_start"] < a["a_end"]))
    pairs = a.join(b, cond)
    hours = hours_between(F.col("b_start"), F.least("a_end", "b_end"))
    return pairs.select(a["id_berco"], F.least("id_a", "id_b").alias("id_a"),
                        F.greatest("id_a", "id_b").alias("id_b"), hours.alias("overlap_hours"))


def berth_overlap_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of berthings at the same berth with overlapping stays."""
    return berth_overlap_conflicts_df(tables.berthing_fact(spark, folder))


BERTH_OVERLAP_CONFLICTS_SQL = """
WITH s AS (SELECT id_atracacao AS id, id_berco, data_atracacao AS st, data_desatracacao AS en FROM berthing_fact
           WHERE data_atracacao IS NOT NULL AND data_desatracacao IS NOT NULL
             AND data_desatracacao > data_atracacao AND id_berco IS NOT NULL)
SELECT a.id_berco, a.id AS id_a, b.id AS id_b,
       (epoch(least(a.en, b.en)) - epoch(greatest(a.st, b.st))) / 3600.0 AS overlap_hours
FROM s a JOIN s b ON a.id_berco = b.id_berco AND a.id < b.id
WHERE greatest(a.st, b.st) < least(a.en, b.en)
"""


def _micros(time: str) -> F.Column:
    """Microseconds since 1970 as a decimal, of which any number can be added up."""
    since = seconds_between(F.lit("1970-01-01").cast("timestamp_ntz"), F.col(time))
    return F.round(since * 1_000_000).cast("decimal(20,0)")


def berth_congestion_wait_df(berthing: DataFrame) -> DataFrame:
    """Per port, how much of the waiting [data_chegada, data_atracacao) passed while another
    vessel was at the same berth. Time covered by several stays counts once.

    Every berth gets a clock that runs only while it is occupied, read at the start and
    end of each wait; so no wait meets the stays one by one. The clock is two running totals:
    the vessels at the berth, and the ends minus the starts of its occupied times."""
    at_berth = berthing.where(F.col("id_berco").isNotNull())
    waits = stored(at_berth.where(F.col(START) > F.col("data_chegada"))
                   .select("id_berco", "porto_atracacao", _micros("data_chegada").alias("begin"), _micros(START).alias("end")), "waits")
    s = stays(at_berth, "id_berco")
    points = [s.select("id_berco", _micros("start").alias("t"), F.lit(1).alias("d")),
              s.select("id_berco", _micros("end").alias("t"), F.lit(-1).alias("d")),
              *[waits.select("id_berco", F.col(c).alias("t"), F.lit(0).alias("d")) for c in ("begin", "end")]]
    changes = points[0]
    for more in points[1:]:
        changes = changes.unionByName(more)
    there = running_total(changes.groupBy("id_berco", "t").agg(F.sum("d").alias("d")), "id_berco", "t", "d", "open")
    before, none = F.col("open") - F.col("d"), F.lit(0).cast("decimal(20,0)")
    edge = F.when((before == 0) & (F.col("open") > 0), -F.col("t")).when((before > 0) & (F.col("open") == 0), F.col("t")).otherwise(none)
    clock = stored(running_total(there.withColumn("edge", edge), "id_berco", "t", "edge", "closed")
                   .select("id_berco", "t", (F.col("closed") + F.when(F.col("open") > 0, F.col("t")).otherwise(none)).alias("clock")), "clock")
    read = waits
    for c in ("begin", "end"):
        read = read.join(clock.select("id_berco", F.col("t").alias(c), F.col("clock").alias(f"{c}_clock")), ["id_berco", c])
    blocked = F.col("end_clock") - F.col("begin_clock")

    def hours(micros: F.Column) -> F.Column:
        return F.sum(micros).cast("double") / 3_600_000_000

    return (read.groupBy("porto_atracacao")
            .agg(F.count(F.lit(1)).alias("n_waits"), F.count(F.when(blocked > 0, 1)).alias("n_blocked"),
                 hours(F.col("end") - F.col("begin")).alias("waiting_hours"), hours(blocked).alias("blocked_hours"))
            .withColumn("blocked_share", F.col("blocked_hours") / F.col("waiting_hours")))


def berth_congestion_wait(spark: SparkSession, folder: str) -> DataFrame:
    """How much of the vessels' waiting at each port was spent while their berth was occupied."""
    return berth_congestion_wait_df(tables.berthing_fact(spark, folder))


BERTH_CONGESTION_WAIT_SQL = """
WITH s AS (SELECT id_berco, data_atracacao AS st, data_desatracacao AS en FROM berthing_fact
           WHERE id_berco IS NOT NULL AND data_desatracacao > data_atracacao),
f AS (SELECT *, coalesce(st > max(en) OVER (PARTITION BY id_berco ORDER BY st, en
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS fresh FROM s),
g AS (SELECT *, count(*) FILTER (fresh) OVER (PARTITION BY id_berco ORDER BY st, en ROWS UNBOUNDED PRECEDING) AS part FROM f),
busy AS (SELECT id_berco, min(st) AS st, max(en) AS en FROM g GROUP BY id_berco, part),
w AS (SELECT id_atracacao, id_berco, porto_atracacao, data_chegada AS st, data_atracacao AS en FROM berthing_fact
      WHERE id_berco IS NOT NULL AND data_atracacao > data_chegada),
b AS (SELECT w.id_atracacao, sum(epoch_us(least(w.en, busy.en)) - epoch_us(greatest(w.st, busy.st))) / 3.6e9 AS hours
      FROM w JOIN busy ON w.id_berco = busy.id_berco AND w.st < busy.en AND busy.st < w.en GROUP BY ALL)
SELECT porto_atracacao, count(*) AS n_waits, count(hours) AS n_blocked, sum(epoch_us(en) - epoch_us(st)) / 3.6e9 AS waiting_hours,
       coalesce(sum(hours), 0) AS blocked_hours, coalesce(sum(hours), 0) / (sum(epoch_us(en) - epoch_us(st)) / 3.6e9) AS blocked_share
FROM w LEFT JOIN b USING (id_atracacao) GROUP BY ALL
"""
