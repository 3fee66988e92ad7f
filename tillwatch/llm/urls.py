"""Point-in-time URL blocklist filtering for web captures, using only native Spark expressions.

An entry has a ``pattern`` such as ``example.org`` or ``example.org/forum``, an ``action`` (``block``, ``allow`` or
``remove``), a ``category`` and a ``listed_at`` timestamp. A pattern matches its host and path, including all subdomains
and subpaths. Each capture is checked against the blocklist as of its fetch time.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.columns import with_columns_evaluated_once
from tillwatch.llm.documents import get_unused_column_name
from tillwatch.operators.sequences import Timeline
from tillwatch.operators.skew import join_lookup
from tillwatch.session import prepare_session
from tillwatch.storage.scratch import materialize

# In ascending order of precedence, to break ties between entries with the same pattern and timestamp.
ACTIONS = ("remove", "allow", "block")

# Optional scheme and user, the host, an optional port, and the path up to the query or fragment.
_URL_PATTERN = r"\A\s*+(?:[a-z][a-z0-9+.-]*+:(?=//))?(?://)?+(?:[^/?#@]*+@)*+(\[[^\]/]*+\]|[^/?#:\s]*+)[^/?#]*+([^?#]*+)"
_MAX_HOST_LENGTH = 253

_LISTING_TIMELINE = Timeline(("pattern",), ("valid_from",))
_AS_OF_TIMELINE = Timeline(("pattern",), ("at", "is_capture"))


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Build the interval ``[valid_from, valid_to)`` for each ``block`` or ``allow`` entry.

    ``valid_to`` is the timestamp of the pattern's next entry, or null if the entry is still active. Entries without
    a host, a timestamp or a known action are ignored.
    """
    prepare_session(entries.sparkSession)
    action_rank = F.array_position(F.lit(list(ACTIONS)), F.col("action"))
    deduplicated_entries = (
        _with_host_and_path(
            entries.select(
                F.col("pattern").alias("url"), "action", "category", "listed_at"
            )
        )
        .filter(
            F.col("host").isNotNull()
            & F.col("listed_at").isNotNull()
            & (action_rank > 0)
        )
        .groupBy(
            F.concat_ws("/", "host", "path").alias("pattern"),
            "host",
            F.size("path").alias("depth"),
            F.col("listed_at").alias("valid_from"),
        )
        .agg(
            F.max(F.struct(action_rank.alias("rank"), "action", "category")).alias(
                "entry"
            )
        )
    )
    intervals = _LISTING_TIMELINE.apply(
        deduplicated_entries,
        lambda df: _LISTING_TIMELINE.reversed().previous(
            df, next=(F.col("valid_from"), 1)
        ),
    )
    return intervals.filter("entry.action != 'remove'").select(
        "pattern",
        "host",
        "depth",
        "entry.action",
        "entry.category",
        "valid_from",
        F.col("next_1").alias("valid_to"),
    )


def apply_url_blocklist(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``blocked`` and the matching blocklist entry to each capture, based on its ``url`` and ``fetched_at``.

    The most specific active entry applies: longest host first, then longest path. It is returned as ``pattern``,
    ``action``, ``category``, ``valid_from`` and ``valid_to``, all null if nothing matches. A capture without a host or
    a timestamp matches no entry and is not blocked. Matching ignores case and percent-encoding. Duplicates are kept.
    """
    intervals = materialize(build_validity_intervals(entries))
    join_key = get_unused_column_name(captures, "capture")
    entry_col = get_unused_column_name(captures, "entry")
    best_matches = (
        _join_intervals_as_of(
            materialize(_get_candidate_patterns(captures, intervals)), intervals
        )
        .groupBy(F.col("capture").alias(join_key))
        .agg(
            F.max_by("entry", F.struct(F.length("entry.host"), "entry.depth")).alias(
                entry_col
            )
        )
    )
    entry_fields = {
        name: F.col(entry_col)[name]
        for name in ("pattern", "action", "category", "valid_from", "valid_to")
    }
    joined_df = join_lookup(
        captures.withColumn(join_key, F.struct("url", "fetched_at")),
        best_matches,
        join_key,
        "left",
    )
    return joined_df.withColumns(
        {"blocked": entry_fields["action"].eqNullSafe("block"), **entry_fields}
    ).drop(join_key, entry_col)


def _get_candidate_patterns(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Pair each distinct ``capture`` with every matching ``pattern`` that was ever listed."""
    labels = F.split("host", r"\.")
    domains = F.transform(
        labels,
        lambda _, index: F.array_join(
            F.slice(labels, index + 1, _MAX_HOST_LENGTH), "."
        ),
    )
    capture_domains = _with_host_and_path(
        captures.select("url", "fetched_at").filter("fetched_at IS NOT NULL")
    ).select(
        F.struct("url", "fetched_at").alias("capture"),
        "path",
        F.explode(domains).alias("host"),
    )
    depths = F.sequence(F.lit(0), F.least("deepest", F.size("path")))
    patterns = F.transform(
        depths, lambda depth: F.concat_ws("/", "host", F.slice("path", 1, depth))
    )
    return (
        join_lookup(
            capture_domains,
            intervals.groupBy("host").agg(F.max("depth").alias("deepest")),
            "host",
        )
        .select("capture", F.explode(patterns).alias("pattern"))
        .join(intervals, "pattern", "left_semi")
        .distinct()
    )


def _join_intervals_as_of(candidates: DataFrame, intervals: DataFrame) -> DataFrame:
    """As-of join each candidate to the interval active at its fetch time.

    Only the latest interval started by that time is checked, regardless of how many the pattern has.
    """
    interval_events = intervals.selectExpr(
        "pattern", "valid_from AS at", "false AS is_capture", "struct(*) AS listing"
    )
    capture_events = candidates.selectExpr(
        "pattern", "capture.fetched_at AS at", "true AS is_capture", "capture"
    )
    events = _AS_OF_TIMELINE.apply(
        interval_events.unionByName(capture_events, allowMissingColumns=True),
        lambda df: _AS_OF_TIMELINE.previous(df, latest=(F.col("listing"), 1)),
    )
    return events.filter(
        "is_capture AND latest_1 IS NOT NULL AND (latest_1.valid_to IS NULL OR at < latest_1.valid_to)"
    ).select("capture", F.col("latest_1").alias("entry"))


def _with_host_and_path(df: DataFrame) -> DataFrame:
    """Parse ``url`` into ``host`` (null if empty or too long) and an array of ``path`` segments."""
    url = F.lower(F.translate("url", "\\", "/"))

    def extract_url_part(group_index: int) -> Column:
        raw = F.regexp_extract(url, _URL_PATTERN, group_index)
        return F.lower(
            F.coalesce(F.try_url_decode(F.replace(raw, F.lit("+"), F.lit("%2B"))), raw)
        )

    parsed_df = with_columns_evaluated_once(
        df,
        host=F.btrim(extract_url_part(1), F.lit(".")),
        path=F.split(F.trim(extract_url_part(2)), "/"),
    )
    host = F.when(F.length("host").between(1, _MAX_HOST_LENGTH), F.col("host"))
    return parsed_df.withColumns({"host": host, "path": F.array_remove("path", "")})
