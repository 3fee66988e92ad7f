"""SQL equivalents of the queries in :mod:`tillwatch.queries.history`."""

from tillwatch.queries.common_sql import TERMINAL_SNAPSHOTS, calendar

_TERMINAL_ATTRIBUTES = ("terminal_type", "terminal_city", "terminal_address")

_BLACKLIST_SNAPSHOTS = """
SELECT passport_num, file_date, min(entry_dt) AS entry_dt
FROM blacklist_feed WHERE passport_num IS NOT NULL GROUP BY ALL
"""


def build_snapshot_diff_sql(
    snapshots: str, feed: str, key: str, tracked_columns: tuple[str, ...]
) -> str:
    """Build SQL that diffs consecutive snapshots, selecting the key, ``file_date``, ``change_type``, ``old_*`` and ``new_*``."""
    change_condition = " OR ".join(
        f"o.{column} IS DISTINCT FROM n.{column}" for column in tracked_columns
    )
    return f"""
    SELECT coalesce(n.{key}, o.{key}) AS {key}, coalesce(n.file_date, o.next_date) AS file_date,
        CASE WHEN o.{key} IS NULL THEN 'I' WHEN n.{key} IS NULL THEN 'D' WHEN {change_condition} THEN 'U' END AS change_type,
        {", ".join(f"o.{column} AS old_{column}, n.{column} AS new_{column}" for column in tracked_columns)}
    FROM (FROM ({snapshots}) WHERE file_date IN (SELECT file_date FROM {feed})) n
    FULL JOIN (
        SELECT s.*, c.file_date AS next_date FROM ({snapshots}) s JOIN ({calendar(feed)}) c ON c.previous = s.file_date
    ) o ON o.{key} = n.{key} AND o.next_date = n.file_date
    """


def _build_history_sql(
    snapshots: str, feed: str, key: str, tracked_columns: tuple[str, ...]
) -> str:
    select_list = ", ".join(
        f"if(change_type = 'D', old_{column}, new_{column}) AS {column}"
        for column in tracked_columns
    )
    return f"""
    SELECT {key}, {select_list}, change_type, if(change_type = 'D' OR ends IS NOT NULL, 'Y', 'N') AS deleted_flg,
        file_date::TIMESTAMP AS effective_from,
        coalesce(strftime(ends - 1, '%Y-%m-%d'), '2999-12-31') || ' 23:59:59' AS effective_to
    FROM (
        SELECT *, lead(file_date) OVER (PARTITION BY {key} ORDER BY file_date) AS ends
        FROM ({build_snapshot_diff_sql(snapshots, feed, key, tracked_columns)}) WHERE change_type IS NOT NULL)
    """


def _build_terminal_history_sql(date_predicate: str) -> str:
    return _build_history_sql(
        TERMINAL_SNAPSHOTS,
        f"(FROM terminal_feed WHERE {date_predicate})",
        "terminal_id",
        _TERMINAL_ATTRIBUTES,
    )


_FIRST_DATE = "(SELECT min(file_date) FROM terminal_feed)"
_LATEST_DATE = "(SELECT max(file_date) FROM terminal_feed)"
_MEDIAN_DATE = "(SELECT quantile_disc(DISTINCT file_date, 0.5) FROM terminal_feed)"

TERMINAL_HISTORY_LOAD = _build_terminal_history_sql("true")

BLACKLIST_HISTORY_LOAD = _build_history_sql(
    _BLACKLIST_SNAPSHOTS, "blacklist_feed", "passport_num", ("entry_dt",)
)

TERMINAL_SNAPSHOT_MERGE = f"""
SELECT *, CASE WHEN effective_from < {_LATEST_DATE} THEN 'closed' WHEN change_type = 'I' THEN 'opened'
    WHEN change_type = 'U' THEN 'revised' ELSE 'tombstoned' END AS merge_action
FROM (({TERMINAL_HISTORY_LOAD}) EXCEPT ({_build_terminal_history_sql(f"file_date < {_LATEST_DATE}")}))
"""

TERMINAL_HISTORY_REPAIR = f"""
WITH broken AS ({_build_terminal_history_sql(f"file_date <> {_MEDIAN_DATE}")}), whole AS ({TERMINAL_HISTORY_LOAD})
SELECT *, 'removed' AS repair FROM (FROM broken EXCEPT FROM whole)
UNION ALL SELECT *, 'added' FROM (FROM whole EXCEPT FROM broken)
"""

TERMINALS_AS_OF = f"""
SELECT terminal_id, terminal_type, terminal_city, terminal_address, effective_from, change_type = 'D' AS removed
FROM ({TERMINAL_HISTORY_LOAD}) WHERE effective_from < {_LATEST_DATE}
QUALIFY effective_from = max(effective_from) OVER (PARTITION BY terminal_id)
"""

TERMINAL_CHANGE_FEED = f"""
SELECT file_date, terminal_id, change_type,
    old_terminal_type AS old_type, old_terminal_city AS old_city, old_terminal_address AS old_address,
    new_terminal_type AS new_type, new_terminal_city AS new_city, new_terminal_address AS new_address,
    change_type = 'U' AND (old_type <> new_type OR old_city <> new_city OR old_address <> new_address) IS NOT TRUE
        AS null_only
FROM ({build_snapshot_diff_sql(TERMINAL_SNAPSHOTS, "terminal_feed", "terminal_id", _TERMINAL_ATTRIBUTES)}) WHERE change_type IS NOT NULL
"""

TERMINAL_CITY_STAYS = f"""
WITH numbered AS (
    SELECT file_date, row_number() OVER (ORDER BY file_date) AS snapshot_no FROM ({calendar("terminal_feed")})),
islands AS (
    SELECT *, snapshot_no - row_number() OVER (PARTITION BY terminal_id, terminal_city ORDER BY file_date) AS island
    FROM ({TERMINAL_SNAPSHOTS}) JOIN numbered USING (file_date)),
stays AS (
    SELECT terminal_id, min(file_date) AS first_date, max(file_date) AS last_date, terminal_city, count(*) AS snapshots
    FROM islands GROUP BY terminal_id, terminal_city, island)
SELECT *, (SELECT count(*) FROM txn_feed
    WHERE terminal = terminal_id AND trans_date::DATE BETWEEN first_date AND last_date) AS operations
FROM stays
"""

_FIRST_SNAPSHOT = f"SELECT * EXCLUDE (file_date) FROM ({TERMINAL_SNAPSHOTS}) WHERE file_date = {_FIRST_DATE}"
_LATEST_SNAPSHOT = f"SELECT * EXCLUDE (file_date) FROM ({TERMINAL_SNAPSHOTS}) WHERE file_date = {_LATEST_DATE}"

TERMINALS_ADDED = f"SELECT * FROM ({_LATEST_SNAPSHOT}) WHERE terminal_id NOT IN (SELECT terminal_id FROM ({_FIRST_SNAPSHOT}))"

TERMINALS_CHANGED = f"""
SELECT * FROM (({_LATEST_SNAPSHOT}) EXCEPT ({_FIRST_SNAPSHOT})) WHERE terminal_id IN (SELECT terminal_id FROM ({_FIRST_SNAPSHOT}))
"""

TERMINALS_DROPPED = f"SELECT terminal_id FROM ({_FIRST_SNAPSHOT}) EXCEPT SELECT terminal_id FROM ({_LATEST_SNAPSHOT})"

TERMINAL_DELTA_LOAD = TERMINAL_HISTORY_LOAD
