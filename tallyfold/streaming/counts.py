"""Windowed counts over record streams: words, events and hashtags.

Every function here takes a static or a streaming DataFrame and returns the
same kind, so one definition serves a live stream, a replay and a batch
check.  Windows are aligned to the Unix epoch by event time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.functions.text import decode_utf8, hashtags, split_words


def decoded(records: DataFrame) -> DataFrame:
    """The record envelope with the payload decoded to text (invalid bytes become U+FFFD)."""
    return records.select("msg_id", "ts", "topic", "shard", "sender_id",
                          decode_utf8(F.col("value")).alias("text"))


def words(records: DataFrame, time_col: str = "ts", text_col: str | None = None) -> DataFrame:
    """One row per word occurrence: (time, word); payload bytes are decoded first."""
    text = F.col(text_col) if text_col else decode_utf8(F.col("value"))
    return records.select(F.col(time_col).alias("ts"), F.explode(split_words(text)).alias("word"))


def window_word_counts(word_rows: DataFrame, length: str, slide: str | None = None) -> DataFrame:
    """(window_start, word, count) over tumbling or sliding windows of event time."""
    win = F.window("ts", length, slide) if slide else F.window("ts", length)
    return (word_rows.groupBy(win.alias("w"), "word").agg(F.count(F.lit(1)).alias("count"))
            .select(F.col("w.start").alias("window_start"), "word", "count"))


def word_totals_sql(view: str) -> str:
    """The per-batch SQL statement: occurrences per word in the batch's word view."""
    return f"SELECT word, count(*) AS total FROM {view} GROUP BY word"


def event_counts(records: DataFrame, length: str = "2 seconds", time_col: str = "ts") -> DataFrame:
    """(window_start, events): every record is one event, whatever its payload."""
    return (records.groupBy(F.window(time_col, length).alias("w")).agg(F.count(F.lit(1)).alias("events"))
            .select(F.col("w.start").alias("window_start"), "events"))


def tag_counts(posts: DataFrame, lengths_seconds: list[int], time_col: str = "created_at") -> DataFrame:
    """(window_seconds, window_start, tag, count) for each tumbling window length."""
    tags = posts.select(F.col(time_col).alias("ts"), F.explode(hashtags(F.col("text"))).alias("tag"))
    parts = []
    for secs in lengths_seconds:
        parts.append(tags.groupBy(F.window("ts", f"{secs} seconds").alias("w"), "tag")
                     .agg(F.count(F.lit(1)).alias("count"))
                     .select(F.lit(secs).alias("window_seconds"), F.col("w.start").alias("window_start"),
                             "tag", "count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


#: Window starts that one group of :func:`slices_to_windows` covers, in seconds.
SPAN_SECONDS = 3600


def slices_to_windows(slice_counts: DataFrame, length_seconds: int, slide_seconds: int) -> DataFrame:
    """Sliding-window counts from per-slide counts: each slice adds to every window covering it.

    ``slice_counts`` holds (slice_start, word, count) on slide-aligned slices;
    a window [s, s + length) covers the slices s, s + slide, ... so the slice
    at t enters the count of the window starting at t - length + slide and
    leaves it after the one starting at t.  Only these changes are shuffled and
    summed up, by word and span of time, so that a frequent word is dealt out;
    the windows between two changes share a count and are listed last.
    """
    span = SPAN_SECONDS // slide_seconds * slide_seconds
    last = F.col("slice_start").cast("long")
    first = last - (length_seconds - slide_seconds)
    spans = F.sequence(F.floor(first / span), F.floor(last / span))
    # A slice that stays in the count up to the end of a span needs no row for leaving it.
    enters = F.struct(F.greatest("first", F.col("span") * span).alias("at"), F.col("count").alias("change"))
    leaves = F.struct((F.col("last") + slide_seconds).alias("at"), (-F.col("count")).alias("change"))
    end = (F.col("span") + 1) * span
    changes = (slice_counts.select("word", "count", first.alias("first"), last.alias("last"), F.explode(spans).alias("span"))
               .select("span", "word", F.inline(F.when(F.col("last") + slide_seconds < end, F.array(enters, leaves))
                                                .otherwise(F.array(enters))))
               .repartition("span", "word").groupBy("span", "word", "at").agg(F.sum("change").alias("change")))
    in_time = Window.partitionBy("span", "word").orderBy("at")
    runs = changes.select("word", "at", F.sum("change").over(in_time).alias("count"),
                          F.lead("at").over(in_time).alias("next"), end.alias("end")).where(F.col("count") > 0)
    starts = F.sequence(F.col("at"), F.coalesce("next", "end") - slide_seconds, F.lit(slide_seconds).cast("long"))
    return (runs.select("word", "count", F.explode(starts).alias("start"))
            .select(F.timestamp_seconds("start").alias("window_start"), "word", F.col("count").cast("long").alias("count")))
