"""Per-user timelines: sessions, page transitions, funnels and transition rank.

A user's loads are ordered by time. One user may send a third of all rows (monitoring probes), so a
timeline is never sorted in one task: it is cut into fixed time buckets no wider than the session
gap. Two loads in one bucket are then always less than a gap apart, so a session can only start at
a bucket's first load, and sessions follow from one small summary row per user and bucket (first
load, last load, count) -- a hash aggregation with map-side combining, whatever a user's volume.
Where the previous load of every row is needed (transitions, gap statistics), each bucket is
ordered on its own and the summary carries the previous bucket's last load across the edge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventstrata.functions.timestamps import utc_date
from eventstrata.operators.common import with_single_row
from eventstrata.operators.explore import with_position
from eventstrata.session import checkpointed

SESSION_GAP_SECONDS = 30 * 60
BUCKET_SECONDS = 3600


def _gap_exceeded(ts: F.Column, prev_ts: F.Column, gap_seconds: int) -> F.Column:
    return (F.unix_micros(ts) - F.unix_micros(prev_ts)) > F.lit(gap_seconds * 1_000_000)


def with_bucket(events: DataFrame, ts: str, width_seconds: int) -> DataFrame:
    return events.withColumn("_b", F.floor(F.unix_micros(ts) / F.lit(width_seconds * 1_000_000)))


def bucket_sessions(
    events: DataFrame,
    key: str = "user_name",
    ts: str = "event_ts",
    tie: str | None = None,
    gap_seconds: int = SESSION_GAP_SECONDS,
    bucket_seconds: int = BUCKET_SECONDS,
) -> DataFrame:
    """One row per key and non-empty bucket: first and last load (as (ts, tie) structs), loads,
    the previous bucket's last load (``_carry``), whether the bucket's first load starts a session
    (``_start``) and the session number the bucket's loads belong to (``_session``).

    Buckets are at most ``gap_seconds`` wide, so only a bucket's first load can start a session.
    """
    width = min(gap_seconds, bucket_seconds)
    bucketed = with_bucket(events, ts, width).groupBy(key, "_b")
    if tie:
        point = F.struct(F.col(ts).alias("ts"), F.col(tie).alias("tie"))
        summary = bucketed.agg(
            F.min(point).alias("_first"), F.max(point).alias("_last"), F.count(F.lit(1)).alias("_n")
        )
    else:
        # Plain timestamps keep the aggregation hash-based (struct extremes need a sort).
        summary = bucketed.agg(
            F.min(ts).alias("_lo"), F.max(ts).alias("_hi"), F.count(F.lit(1)).alias("_n")
        ).select(
            key, "_b", "_n",
            F.struct(F.col("_lo").alias("ts"), F.lit(None).cast("string").alias("tie")).alias("_first"),
            F.struct(F.col("_hi").alias("ts"), F.lit(None).cast("string").alias("tie")).alias("_last"),
        )
    by_key = Window.partitionBy(key).orderBy("_b")
    summary = summary.withColumn("_carry", F.lag("_last").over(by_key))
    starts = F.col("_carry").isNull() | _gap_exceeded(F.col("_first.ts"), F.col("_carry.ts"), gap_seconds)
    return summary.withColumn("_start", starts).withColumn(
        "_session",
        F.sum(F.col("_start").cast("int")).over(by_key.rowsBetween(Window.unboundedPreceding, 0)),
    )


def sessionize(
    events: DataFrame,
    key: str = "user_name",
    ts: str = "event_ts",
    tie: str | None = None,
    gap_seconds: int = SESSION_GAP_SECONDS,
    bucket_seconds: int = BUCKET_SECONDS,
) -> DataFrame:
    """Add ``prev_ts``/``prev_tie`` (the previous load in the key's timeline), ``is_start`` and
    ``session_no`` (1, 2, ... per key) to every row.

    Rows are ordered by ``ts`` then ``tie``. A session starts at the first load and at every load
    more than ``gap_seconds`` after the previous one; equal times share a session.
    """
    width = min(gap_seconds, bucket_seconds)
    tie_col = F.col(tie) if tie else F.lit(None).cast("string")
    b = with_bucket(events, ts, width).withColumn("_tie", tie_col)
    in_bucket = Window.partitionBy(key, "_b").orderBy(F.col(ts), F.col("_tie"))
    b = b.withColumn("_lprev", F.lag(F.struct(F.col(ts).alias("ts"), F.col("_tie").alias("tie"))).over(in_bucket))
    summary = bucket_sessions(events, key, ts, tie, gap_seconds, bucket_seconds).select(
        key, "_b", "_carry", "_start", "_session"
    )
    joined = b.join(summary, [key, "_b"])
    prev = F.coalesce(F.col("_lprev"), F.col("_carry"))
    return joined.select(
        *[F.col(c) for c in events.columns],
        prev["ts"].alias("prev_ts"),
        prev["tie"].alias("prev_tie"),
        (F.col("_lprev").isNull() & F.col("_start")).alias("is_start"),
        F.col("_session").cast("int").alias("session_no"),
    )


def followed_within(events: DataFrame, gap_seconds: int, by: str = "true", same_instant: bool = False) -> DataFrame:
    """Add ``followed``: whether an event of the same user that meets the SQL condition ``by`` comes later, within the gap.

    Both ends of the gap count; events at the same instant do only with ``same_instant``. Users are cut into
    buckets as long as the gap, so a busy user is spread over many tasks. The next such event within the gap lies
    in the same bucket or is the first of the bucket after it, which is therefore copied into the one before.
    """
    at = F.unix_micros("event_ts")
    rows = with_bucket(events, "event_ts", gap_seconds).select("*", at.alias("_at"), F.when(F.expr(by), at).alias("_mark"))
    firsts = rows.where("_mark IS NOT NULL").groupBy("user_name", "_b").agg(F.min("_mark").alias("_mark"))
    copied = firsts.select("user_name", (F.col("_b") - 1).alias("_b"), F.col("_mark").alias("_at"), "_mark", F.lit(True).alias("_copy"))
    nearest_first = Window.partitionBy("user_name", "_b").orderBy(F.desc("_at"))
    later = nearest_first.rangeBetween(Window.unboundedPreceding, 0 if same_instant else -1)
    followed = F.min("_mark").over(later) - F.col("_at") <= gap_seconds * 1_000_000
    both = rows.unionByName(copied, allowMissingColumns=True)
    return both.withColumn("followed", F.coalesce(followed, F.lit(False))).where("_copy IS NULL").select(*events.columns, "followed")


def _timeline_rows(silver: DataFrame, need_page: bool = False) -> DataFrame:
    rows = silver.where(F.col("event_ts").isNotNull() & F.col("user_name").isNotNull())
    if need_page:
        rows = rows.where(F.col("page").isNotNull())
    return rows.select("user_name", "event_ts", "page")


def user_sessions(silver: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """One row per user session: number, first and last load, loads and distinct pages.

    Built from the bucket summary: session bounds and counts are sums over buckets, and distinct
    pages come from (user, bucket, page) partial aggregates joined to the buckets' session numbers,
    so no raw row is sorted or joined.
    """
    rows = _timeline_rows(silver)
    summary = bucket_sessions(rows, gap_seconds=gap_seconds)
    width = min(gap_seconds, BUCKET_SECONDS)
    sessions = summary.groupBy("user_name", "_session").agg(
        F.min("_first.ts").alias("session_start"),
        F.max("_last.ts").alias("session_end"),
        F.sum("_n").alias("loads"),
    )
    pages = (
        with_bucket(rows.where(F.col("page").isNotNull()), "event_ts", width)
        .select("user_name", "_b", "page")
        .distinct()
        .join(summary.select("user_name", "_b", "_session"), ["user_name", "_b"])
        .groupBy("user_name", "_session")
        .agg(F.countDistinct("page").alias("distinct_pages"))
    )
    return sessions.join(pages, ["user_name", "_session"], "left").select(
        "user_name",
        F.col("_session").cast("int").alias("session_no"),
        "session_start",
        "session_end",
        "loads",
        F.coalesce("distinct_pages", F.lit(0)).alias("distinct_pages"),
    )


def daily_session_summary(silver: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions, users, mean loads and mean duration per UTC date of session start."""
    sessions = user_sessions(silver, gap_seconds)
    duration = (F.unix_micros("session_end") - F.unix_micros("session_start")) / F.lit(1e6)
    return sessions.groupBy(utc_date(F.col("session_start")).alias("date")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.countDistinct("user_name").alias("users"),
        F.avg(F.col("loads").cast("double")).alias("avg_loads"),
        F.avg(duration).alias("avg_duration_seconds"),
    )


def page_transitions(silver: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Moves from one page to the next (ordered by time, then page) at most ``gap_seconds`` apart."""
    rows = sessionize(_timeline_rows(silver, need_page=True), tie="page", gap_seconds=gap_seconds)
    moves = rows.where(F.col("prev_ts").isNotNull() & ~F.col("is_start"))
    return moves.groupBy(F.col("prev_tie").alias("from_page"), F.col("page").alias("to_page")).agg(
        F.count(F.lit(1)).alias("transitions")
    )


def page_transition_rank(
    silver: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-12,
    max_iterations: int = 500,
) -> DataFrame:
    """PageRank of the weighted page-transition graph, iterated until the L1 change is below
    ``tolerance``. Mass of pages without out-edges is spread evenly over all pages.

    Each iteration is a join and an aggregation over the edge table; the score table is
    checkpointed to the shared checkpoint folder every iteration so lineage stays one step long.
    """
    edges = page_transitions(silver).select(
        F.col("from_page").alias("src"), F.col("to_page").alias("dst"),
        F.col("transitions").cast("double").alias("w"),
    )
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    norm = edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p"))
    nodes = edges.select(F.col("src").alias("page")).union(edges.select(F.col("dst").alias("page")))
    nodes = nodes.distinct()
    nodes = nodes.join(out_w.select(F.col("src").alias("page"), F.lit(True).alias("has_out")),
                       "page", "left").select("page", F.coalesce("has_out", F.lit(False)).alias("has_out"))
    nodes = checkpointed(nodes)
    n = nodes.count()
    if n == 0:
        return nodes.select("page", F.lit(0.0).alias("score"), F.lit(0).alias("rank"))
    norm = checkpointed(norm)
    scores = checkpointed(nodes.select("page", "has_out", F.lit(1.0 / n).alias("score")))
    for _ in range(max_iterations):
        dangling = scores.where(~F.col("has_out")).agg(
            F.coalesce(F.sum("score"), F.lit(0.0)).alias("_dm")
        )
        flow = (
            norm.join(scores.select(F.col("page").alias("src"), "score"), "src")
            .groupBy(F.col("dst").alias("page"))
            .agg(F.sum(F.col("score") * F.col("p")).alias("_in"))
        )
        nxt = checkpointed(with_single_row(scores.join(flow, "page", "left"), dangling).select(
            "page",
            "has_out",
            (F.lit((1.0 - damping) / n)
             + F.lit(damping) * (F.coalesce("_in", F.lit(0.0)) + F.col("_dm") / F.lit(n)))
            .alias("score"),
            F.col("score").alias("_old"),
        ))
        change = nxt.agg(F.sum(F.abs(F.col("score") - F.col("_old")))).first()[0]
        scores = nxt.drop("_old")
        if change < tolerance:
            break
    else:
        raise RuntimeError(f"page ranks still change by {change} after {max_iterations} iterations")
    ranked = with_position(scores.select("page", "score"), [F.col("score").desc(), F.col("page").asc()])
    return ranked.select("page", "score", F.col("position").cast("int").alias("rank"))


# Funnel steps: (step number, name, predicate on page).
FUNNEL_STEPS = (
    (1, "home", lambda p: p == "/home"),
    (2, "products", lambda p: (p == "/products") | p.startswith("/products/")),
    (3, "cart", lambda p: p == "/cart"),
    (4, "checkout", lambda p: p == "/checkout"),
)


def checkout_funnel(silver: DataFrame) -> DataFrame:
    """Per UTC date, users reaching each funnel step in order (t1 <= t2 <= ... on that date).

    The earliest time of each step after the previous step's earliest time decides whether a user
    reaches the next step, so each step is one join of that step's loads with one row per
    (user, date) from the step before, and one aggregation.
    """
    rows = _timeline_rows(silver, need_page=True).withColumn("date", utc_date(F.col("event_ts")))
    reached = []
    prev = None
    for step, _name, match in FUNNEL_STEPS:
        loads = rows.where(match(F.col("page")))
        if prev is not None:
            loads = loads.join(prev, ["user_name", "date"]).where(F.col("event_ts") >= F.col("_t"))
        prev = loads.groupBy("user_name", "date").agg(F.min("event_ts").alias("_t"))
        reached.append(prev.groupBy("date").agg(F.count(F.lit(1)).alias(f"s{step}")))
    table = reached[0]
    for extra in reached[1:]:
        table = table.join(extra, "date", "left")
    stack = ", ".join(
        f"{step}, '{name}', coalesce(s{step}, 0L)" for step, name, _ in FUNNEL_STEPS
    )
    return table.selectExpr(
        "date", f"stack({len(FUNNEL_STEPS)}, {stack}) as (step, step_name, users)"
    ).withColumn("step", F.col("step").cast("int"))
