"""How the detection rule does, and how other settings of it would have done.

All reviews start from counts per address and window.  Bans begin where a window
ends and last a whole number of windows, so a ban covers all clicks of a window
or none, and even a very busy address has few rows to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickguard.config import DEFAULT_RULE, DetectionRule
from clickguard.operators.detection import detections, window_counts
from clickguard.operators.lateness import greatest_before
from clickguard.operators.tagging import tag_with_history

MINUTE = 60_000_000


def _start(time: Column, seconds: int) -> Column:
    """The epoch second at which the window of ``time`` starts."""
    second = F.unix_seconds(time)
    return second - F.pmod(second, F.lit(seconds))


def _bans_before(rule: DetectionRule):
    """An address's windows whose bans cover the current one."""
    return Window.partitionBy("ip").orderBy("start").rangeBetween(-rule.ban_seconds, -rule.window_seconds)


def limit_sweep(clicks: DataFrame, rule: DetectionRule = DEFAULT_RULE) -> DataFrame:
    """What every possible request limit would ban: ``request_limit, detections, addresses, banned_clicks``.

    One row per limit from 1 to the greatest count of any window.  A single
    pass serves them all: a window or click is banned under every limit below
    the greatest count that reaches it.
    """
    counts = window_counts(clicks, rule).filter("ip IS NOT NULL").select("ip", F.unix_seconds("window_start").alias("start"), F.col("num_of_requests").alias("n"))
    reached = counts.withColumns({"most": F.max("n").over(_bans_before(rule)), "rank": F.row_number().over(Window.partitionBy("ip").orderBy(F.desc("n")))})
    zero = F.lit(0).cast("long")

    def banned_up_to(count: Column, windows: Column, addresses: Column, clicks: Column) -> Column:
        return F.struct(count.alias("count"), windows.alias("windows"), addresses.alias("addresses"), clicks.alias("clicks"))

    one = F.lit(1).cast("long")
    parts = F.array(
        banned_up_to(F.col("n"), one, (F.col("rank") == 1).cast("long"), zero), banned_up_to(F.coalesce("most", zero), zero, zero, F.col("n"))
    )
    sums = reached.select(F.inline(parts)).groupBy("count").agg(*[F.sum(c).alias(c) for c in ("windows", "addresses", "clicks")])
    # Only distinct counts are left, and a limit shares its row with the next greater count.
    above = Window.orderBy(F.desc("count")).rowsBetween(Window.unboundedPreceding, 0)
    totals = [F.sum(c).over(above).alias(c) for c in ("windows", "addresses", "clicks")]
    below = F.lead("count", 1, 0).over(Window.orderBy(F.desc("count")))
    steps = sums.filter("count > 0").select("count", F.greatest(below, F.lit(1)).alias("below"), *totals)
    limits = steps.filter("below < count").select(F.explode(F.sequence("below", F.col("count") - 1)).alias("request_limit"), "windows", "addresses", "clicks")
    last = steps.groupBy().agg(F.max("count").alias("request_limit")).filter("request_limit IS NOT NULL").select("request_limit", *[zero.alias(c) for c in ("windows", "addresses", "clicks")])
    return limits.unionByName(last).select("request_limit", F.col("windows").alias("detections"), "addresses", F.col("clicks").alias("banned_clicks"))


def detection_delay(clicks: DataFrame, arrival: str = "timestamp", rule: DetectionRule = DEFAULT_RULE, seconds: int = 60) -> DataFrame:
    """When each detected bot broke the limit, when that could be known, and whether that was within ``seconds``.

    Both are the first time beyond the limit in order, by the clicks' own clock
    and by ``arrival``.  Each task passes on no more times of a window than the
    limit allows and one.
    """
    nth = rule.threshold + 1
    clocks = F.array(*[F.struct(F.lit(c).alias("clock"), F.col(t).alias("at")) for c, t in (("own", "event_time"), ("known", arrival))])
    timed = clicks.filter("ip IS NOT NULL AND event_time IS NOT NULL")
    times = timed.select("ip", _start(F.col("event_time"), rule.window_seconds).alias("start"), F.inline(clocks))
    order = Window.partitionBy("ip", "start", "clock").orderBy("at")
    reached = times.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= nth).filter(F.col("place") == nth)
    found = reached.groupBy("ip", "start").agg(
        F.max(F.when(F.col("clock") == "own", F.col("at"))).alias("exceeded_at"), F.max(F.when(F.col("clock") == "known", F.col("at"))).alias("known_at")
    )
    in_time = F.col("known_at") <= F.col("exceeded_at") + F.expr(f"INTERVAL {int(seconds)} SECONDS")
    return found.select("ip", F.timestamp_seconds("start").alias("window_start"), "exceeded_at", "known_at", in_time.alias("in_time"))


def lateness_sweep(clicks: DataFrame, arrival: str = "timestamp", most_minutes: int = 60, rule: DetectionRule = DEFAULT_RULE) -> DataFrame:
    """The late requests and the detections left for each allowed lateness: ``lateness_minutes, late_requests, detections``.

    A request is late when it lies at least that far behind the greatest time
    among the requests that arrived before it.
    """
    timed = clicks.filter("event_time IS NOT NULL").select("ip", "event_time", arrival)
    lag = F.unix_micros("seen") - F.unix_micros("event_time")
    # The least lateness that lets a request in.
    enough = F.when(lag >= 0, F.least(F.floor(lag / MINUTE) + 1, F.lit(most_minutes + 1))).otherwise(0).cast("int")
    judged = timed.join(greatest_before(timed, arrival), arrival, "left").withColumn("enough", enough)
    counts = judged.groupBy("ip", _start(F.col("event_time"), rule.window_seconds).alias("start"), "enough").agg(F.count("*").alias("n"))
    let_in = F.sum("n").over(Window.partitionBy("ip", "start").orderBy("enough"))
    counts = counts.withColumn("let_in", let_in)

    nothing, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    late = counts.filter("enough > 0").groupBy("enough").agg(F.sum("n").alias("n"))
    late = late.select(F.explode(F.sequence(F.lit(0), F.col("enough") - 1)).alias("minutes"), F.col("n").alias("late"), nothing.alias("found"))
    flagged = counts.filter((F.col("let_in") > rule.threshold) & (F.col("let_in") - F.col("n") <= rule.threshold) & (F.col("enough") <= most_minutes))
    flagged = flagged.groupBy("enough").agg(F.count("*").alias("n"))
    flagged = flagged.select(F.explode(F.sequence("enough", F.lit(most_minutes))).alias("minutes"), nothing.alias("late"), F.col("n").alias("found"))
    every = clicks.sparkSession.range(most_minutes + 1).select(F.col("id").cast("int").alias("minutes"), nothing.alias("late"), nothing.alias("found"))
    return (
        every.unionByName(late).unionByName(flagged).groupBy(F.col("minutes").alias("lateness_minutes")).agg(F.sum("late").alias("late_requests"), F.sum("found").alias("detections"))
    )


def retry_false_bans(clicks: DataFrame, content: list[str], rule: DetectionRule = DEFAULT_RULE) -> DataFrame:
    """Bans that exist only because repeated messages count as requests.

    Clicks that agree in the columns ``content`` are one request, however often
    sent.  Returns ``ip, ban_start, num_of_messages, num_of_requests`` and
    ``misflagged_requests``, those that fall under the false ban and under no
    ban that would stand without repeats.
    """
    timed = clicks.filter("ip IS NOT NULL AND event_time IS NOT NULL")
    requests = timed.groupBy("ip", _start(F.col("event_time"), rule.window_seconds).alias("start"), *content).agg(F.count("*").alias("sent"))
    windows = requests.groupBy("ip", "start").agg(F.sum("sent").alias("messages"), F.count("*").alias("requests"))
    standing = F.coalesce(F.max(F.col("requests") > rule.threshold).over(_bans_before(rule)), F.lit(False))
    free = windows.withColumn("free", F.when(standing, 0).otherwise(F.col("requests")))
    covered = Window.partitionBy("ip").orderBy("start").rangeBetween(rule.window_seconds, rule.ban_seconds)
    counted = free.withColumn("misflagged", F.coalesce(F.sum("free").over(covered), F.lit(0)))
    false = counted.filter((F.col("messages") > rule.threshold) & (F.col("requests") <= rule.threshold))
    return false.select(
        "ip",
        F.timestamp_seconds(F.col("start") + rule.window_seconds).alias("ban_start"),
        F.col("messages").alias("num_of_messages"),
        F.col("requests").alias("num_of_requests"),
        F.col("misflagged").alias("misflagged_requests"),
    )


def edge_bursts(clicks: DataFrame, rule: DetectionRule = DEFAULT_RULE) -> DataFrame:
    """Bursts above the limit that escape because they straddle the edge of two windows.

    Returns ``ip, edge, peak_requests`` (the most clicks in any window's length
    across the edge) and ``already_banned``.  Only edges whose two windows hold
    enough clicks together are looked at, so few clicks are compared, and no
    more than twice the limit for each edge.
    """
    width = rule.window_seconds
    timed = clicks.filter("ip IS NOT NULL AND event_time IS NOT NULL").select("ip", "event_time")
    counts = window_counts(timed, rule)
    edges = F.explode(F.array("start", F.col("start") + width)).alias("edge")
    near = counts.select("ip", F.unix_seconds("window_start").alias("start"), "num_of_requests").select("ip", "num_of_requests", edges)
    near = near.groupBy("ip", "edge").agg(F.sum("num_of_requests").alias("both"), F.max("num_of_requests").alias("most"))
    near = near.filter((F.col("both") > rule.threshold) & (F.col("most") <= rule.threshold)).select("ip", "edge")

    beside = timed.withColumn("start", _start(F.col("event_time"), width)).select("ip", F.unix_micros("event_time").alias("at"), edges)
    times = beside.join(near, ["ip", "edge"]).groupBy("ip", "edge").agg(F.collect_list("at").alias("times"))
    edge, length = F.col("edge") * 1_000_000, width * 1_000_000
    # A span may as well begin with one of its clicks, or right before the edge.
    begins = F.concat(F.filter("times", lambda t: (t > edge - length) & (t < edge)), F.array(edge - 1))
    inside = F.transform(begins, lambda b: F.size(F.filter("times", lambda t: (t >= b) & (t < b + length))))
    bursts = times.withColumn("peak", F.array_max(inside).cast("long")).filter(F.col("peak") > rule.threshold)
    bursts = bursts.select("ip", F.timestamp_seconds("edge").alias("edge"), F.col("peak").alias("peak_requests"))
    tagged = tag_with_history(bursts, detections(counts, rule), rule.ban_seconds, time_column="edge")
    return tagged.withColumnRenamed("is_bot", "already_banned")
