"""Streaming jobs for the search site: catalog updates, keystrokes, picks and result requests.

Events can arrive late or be redelivered at any time, so by default these jobs keep state for every
event. Passing a `horizon`, such as "7 days", sets a watermark delay that bounds the state. An event
behind the watermark can't be distinguished from a duplicate, so it is written to the incremental
table `<output>/quarantine/searches` or `<output>/quarantine/requests` instead.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    day,
    explode,
    floor,
    hour,
    lit,
    make_dt_interval,
    make_timestamp_ntz,
    month,
    struct,
    timestamp_seconds,
    when,
    year,
)

from maltlens.functions.labels import display_label
from maltlens.operators.joins import join_dimension
from maltlens.plans.catalog.links import get_valid_links
from maltlens.plans.catalog.store import with_null_update_metadata, newest_records
from maltlens.sources.scratch import materialize
from maltlens.streaming.live_table import LiveTable, StreamJob

# A request is attributed to a pick if it follows within this many seconds.
PICK_ATTRIBUTION_SECONDS = 300
# A gap between keystrokes longer than this many seconds starts a new attempt.
SESSION_GAP_SECONDS = 30


def _time_bucket(timestamp: Column, seconds: int) -> Column:
    """Return the start of the tumbling window for `timestamp`, regardless of session time zone."""
    epoch_seconds = (timestamp - lit("1970-01-01").cast("timestamp_ntz")).cast(
        "decimal(20, 6)"
    )
    return timestamp_seconds(floor(epoch_seconds / seconds).cast("long") * seconds)


def _with_time_bucket(
    events: DataFrame, bucket: Column, horizon: str | None
) -> DataFrame:
    """Add `bucket` as `slot`. With a `horizon`, watermark it so that state keyed by it expires."""
    bucketed = events.withColumn("slot", bucket)
    return bucketed.withWatermark("slot", horizon) if horizon else bucketed


def _add_seconds(timestamp: Column, seconds: int) -> Column:
    return timestamp + make_dt_interval(secs=lit(seconds))


def publish_catalog(
    initial_catalog: DataFrame, updates: DataFrame, output: str
) -> StreamJob:
    """Upsert updates into the serving store. A stale update never overwrites a newer record."""
    records = with_null_update_metadata(initial_catalog)
    store = LiveTable(initial_catalog.sparkSession, f"{output}/catalog", newest_records)
    store.start_from(records)
    return StreamJob(updates.select(records.columns), output, store.apply, store.read)


def count_hourly_recommendations(
    requests: DataFrame, catalog: DataFrame, output: str, horizon: str | None = None
) -> StreamJob:
    """Count, per hour and beer, the distinct requests and sessions in which it was recommended.

    The stream deduplicates requests by id and session impressions by session, beer and hour, which
    makes both counts additive.
    """
    links = materialize(get_valid_links(catalog))
    start_of_hour = make_timestamp_ntz(
        *(extract("requested_at") for extract in (year, month, day, hour)),
        lit(0),
        lit(0),
    )

    def get_impressions(requests_df: DataFrame) -> DataFrame:
        impressions = join_dimension(requests_df, links, "beer_id", "inner")
        return impressions.select(
            "slot", start_of_hour.alias("hour_start"), "target_id", "session_id"
        )

    hourly_requests = _with_time_bucket(
        requests, _time_bucket(col("requested_at"), 3600), horizon
    )
    request_impressions = get_impressions(
        hourly_requests.dropDuplicates(["request_id", "slot"])
    )
    session_impressions = get_impressions(
        hourly_requests.dropna(subset="session_id")
    ).dropDuplicates()
    output_columns = ("hour_start", "beer_id", "shown", "sessions")
    changes = (
        request_impressions.select("hour_start", "target_id", lit(1), lit(0))
        .union(session_impressions.select("hour_start", "target_id", lit(0), lit(1)))
        .toDF(*output_columns)
    )

    def sum_counts(counts: DataFrame) -> DataFrame:
        return (
            counts.groupBy("hour_start", "beer_id")
            .sum("shown", "sessions")
            .toDF(*output_columns)
        )

    table = LiveTable(requests.sparkSession, f"{output}/hourly_counts", sum_counts)
    job = StreamJob(changes, output, table.apply, table.read, remembers_events=True)
    return job.quarantining("slot", requests=hourly_requests) if horizon else job


def match_picks(
    searches: DataFrame,
    requests: DataFrame,
    catalog: DataFrame,
    output: str,
    horizon: str | None = None,
) -> StreamJob:
    """Left join each pick to the requests that follow it in the same session.

    `label_agrees` is true if the requested beer has the picked label. The join key is session and
    time bucket, so a pick is only compared with nearby requests, even in a very active session.
    A pick behind the watermark is still emitted but may miss requests, so it is also quarantined.
    """
    picks = searches.dropna(subset="picked_label")
    typed_at = col("typed_at")
    requested_at = col("requested_at")
    deadline = _add_seconds(typed_at, PICK_ATTRIBUTION_SECONDS)
    pick_buckets = explode(
        array(
            *(_time_bucket(t, PICK_ATTRIBUTION_SECONDS) for t in (typed_at, deadline))
        )
    )
    bucketed_picks = _with_time_bucket(picks, pick_buckets, horizon)
    bucketed_requests = _with_time_bucket(
        requests, _time_bucket(requested_at, PICK_ATTRIBUTION_SECONDS), horizon
    )
    matches = (
        bucketed_picks.dropDuplicates(["query_id", "slot"])
        .join(
            bucketed_requests.dropDuplicates(["request_id", "slot"]),
            ["session_id", "slot"],
        )
        .filter(requested_at.between(typed_at, deadline))
        .select("query_id", "request_id", "beer_id", "picked_label")
    )

    def drop_matched_placeholders(df: DataFrame) -> DataFrame:
        matched = df.dropna(subset="request_id")
        placeholders = df.filter(col("request_id").isNull()).distinct()
        matched_ids = matched.select("query_id").distinct()
        return matched.unionByName(
            placeholders.join(matched_ids, "query_id", "left_anti")
        )

    table = LiveTable(
        searches.sparkSession, f"{output}/pick_requests", drop_matched_placeholders
    )
    labels = catalog.select("beer_id", display_label())

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        label_matches = col("label").eqNullSafe(col("picked_label"))
        enriched = join_dimension(materialize(batch_df), labels, "beer_id").withColumn(
            "label_agrees", when(col("request_id").isNotNull(), label_matches)
        )
        table.apply(
            enriched.select("query_id", "request_id", "beer_id", "label_agrees"),
            batch_id,
        )

    changes = matches.unionByName(picks.select("query_id"), allowMissingColumns=True)
    job = StreamJob(changes, output, process_batch, table.read, remembers_events=True)
    return (
        job.quarantining("slot", searches=bucketed_picks, requests=bucketed_requests)
        if horizon
        else job
    )


def _aggregate_keystrokes(parts: DataFrame, *group_cols: Column | str) -> DataFrame:
    aggregated = parts.groupBy("session_id", *group_cols).agg(
        F.min("started_at").alias("started_at"),
        F.max("last").alias("last"),
        F.sum("keystrokes").alias("keystrokes"),
        bool_or("picked").alias("picked"),
    )
    return aggregated.select("session_id", "started_at", "last", "keystrokes", "picked")


def _sessionize_attempts(parts: DataFrame) -> DataFrame:
    """Merge partial attempts that overlap or are at most `SESSION_GAP_SECONDS` apart.

    Rows that start in the same time bucket always belong to one attempt and are pre-aggregated
    before the shuffle. Each session's window therefore sees at most two rows per minute, regardless
    of keystroke volume.
    """
    pre_aggregated = _aggregate_keystrokes(
        parts, _time_bucket(col("started_at"), SESSION_GAP_SECONDS)
    )
    window = Window.partitionBy("session_id").orderBy("started_at")
    previous_end = F.max("last.typed_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = pre_aggregated.withColumn(
        "is_new", col("started_at") > _add_seconds(previous_end, SESSION_GAP_SECONDS)
    )
    numbered = flagged.withColumn("attempt", count_if("is_new").over(window))
    return _aggregate_keystrokes(numbered, "attempt")


def fold_search_attempts(
    searches: DataFrame, output: str, horizon: str | None = None
) -> StreamJob:
    """Sessionize keystrokes into search attempts. A late keystroke may merge two attempts."""
    bucketed = _with_time_bucket(
        searches, _time_bucket(col("typed_at"), SESSION_GAP_SECONDS), horizon
    )
    keystrokes = bucketed.dropna(subset="session_id").dropDuplicates(
        ["query_id", "slot"]
    )
    partial_attempts = keystrokes.select(
        "session_id",
        col("typed_at").alias("started_at"),
        struct("typed_at", "query_id", "q").alias("last"),
        lit(1).alias("keystrokes"),
        col("picked_label").isNotNull().alias("picked"),
    )
    table = LiveTable(searches.sparkSession, f"{output}/attempts", _sessionize_attempts)

    def read_result() -> DataFrame:
        ended_at = col("last.typed_at").alias("ended_at")
        last_q = col("last.q").alias("last_q")
        return table.read().select(
            "session_id", "started_at", ended_at, "keystrokes", last_q, "picked"
        )

    job = StreamJob(
        partial_attempts, output, table.apply, read_result, remembers_events=True
    )
    return job.quarantining("slot", searches=bucketed) if horizon else job
