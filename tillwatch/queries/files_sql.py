"""SQL equivalents of the queries in :mod:`tillwatch.queries.files` that depend only on file names."""

FEED_CATALOG = r"""
WITH named AS (
    SELECT file_path, split_part(file_path, '/', 1) AS area, split_part(file_path, '/', -1) AS file_name,
        suffix(file_name, '.backup') AS is_backup,
        regexp_extract(if(is_backup, left(file_name, -7), file_name), '(?s)^(.+)_([0-9]{8})\.([^._]+)$',
            ['feed', 'stamp', 'extension']) AS parts,
        if(suffix(parts['stamp'], '0000'), NULL, try_strptime(parts['stamp'], '%d%m%Y')::DATE) AS load_date
    FROM landing_files)
SELECT file_path, area, file_name, if(load_date IS NULL, NULL, parts.feed) AS feed, load_date,
    if(load_date IS NULL, NULL, parts.extension) AS extension, is_backup,
    area = 'data' AND NOT is_backup AND load_date IS NOT NULL AND parts.feed || '.' || parts.extension
        IN ('transactions.txt', 'terminals.xlsx', 'passport_blacklist.xlsx') AS loadable
FROM named
"""

PENDING_FILES = f"""
SELECT file_path, feed, load_date, octet_length(file_bytes) AS size_bytes
FROM ({FEED_CATALOG}) JOIN landing_files USING (file_path)
WHERE loadable AND 'archive/' || file_path[6:] || '.backup' NOT IN (SELECT file_path FROM landing_files)
"""

FEED_BATCHES = f"""
SELECT load_date, (row_number() OVER (ORDER BY load_date))::INT AS batch_no, * EXCLUDE (load_date),
    bool_and(complete) OVER (ORDER BY load_date) AS ready
FROM (
    SELECT load_date, count(*) FILTER (WHERE feed = 'transactions') AS transaction_files,
        count(*) FILTER (WHERE feed = 'terminals') AS terminal_files,
        count(*) FILTER (WHERE feed = 'passport_blacklist') AS blacklist_files, count(DISTINCT feed) = 3 AS complete
    FROM ({PENDING_FILES}) GROUP BY load_date)
"""
