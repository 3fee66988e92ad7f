"""Plain SQL equivalents of the queries in :mod:`tillwatch.queries.networks`."""

from tillwatch.queries.common_sql import LATEST_VERDICTS

_CLIENT_GRAPH = """
people AS (
    SELECT client_id, nullif(trim(passport_num, ' '), '') AS passport, nullif(trim(phone, ' '), '') AS phone,
        coalesce(passport IN (SELECT trim(passport_num, ' ') FROM blacklist_feed), false) AS listed
    FROM bank_clients),
links AS (
    SELECT a.client_id, b.client_id AS other FROM people a JOIN people b USING (passport)
    UNION SELECT a.client_id, b.client_id FROM people a JOIN people b USING (phone))
"""

IDENTITY_RINGS = f"""
WITH RECURSIVE {_CLIENT_GRAPH},
reach AS (
    SELECT client_id AS origin, client_id FROM people
    UNION SELECT origin, other FROM reach JOIN links USING (client_id))
SELECT client_id, ring_id, count(*) OVER ring AS ring_size, count(*) FILTER (WHERE listed) OVER ring AS listed_members
FROM people JOIN (SELECT client_id, min(origin) AS ring_id FROM reach GROUP BY client_id) USING (client_id)
WINDOW ring AS (PARTITION BY ring_id)
"""

BLACKLIST_DISTANCE = f"""
WITH RECURSIVE {_CLIENT_GRAPH},
walks AS (
    SELECT client_id AS origin, client_id, 0 AS steps, ring_size
    FROM people JOIN ({IDENTITY_RINGS}) USING (client_id) WHERE listed
    UNION SELECT origin, other, steps + 1, ring_size FROM walks JOIN links USING (client_id) WHERE steps < ring_size)
SELECT client_id, steps AS distance, origin AS nearest_client FROM walks
QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY steps, origin) = 1
"""

TERMINAL_RISK_SPREAD = f"""
WITH RECURSIVE edges AS (
    SELECT DISTINCT card_num, terminal FROM txn_feed WHERE card_num IS NOT NULL AND terminal IS NOT NULL),
arcs AS (
    SELECT 'card' AS node_type, card_num AS node_id, 'terminal' AS other_type, terminal AS other_id FROM edges
    UNION ALL SELECT 'terminal', terminal, 'card', card_num FROM edges),
sources AS (
    SELECT DISTINCT card_num FROM txn_feed JOIN ({LATEST_VERDICTS}) USING (trans_id) SEMI JOIN edges USING (card_num)
    WHERE is_fraud),
nodes AS (
    SELECT node_type, node_id, count(*) AS degree,
        if(node_type = 'card' AND node_id IN (FROM sources), 1 / (SELECT count(*) FROM sources), 0) AS seed
    FROM arcs GROUP BY node_type, node_id),
spread AS (
    SELECT node_type, node_id, degree, seed AS risk, 0 AS step FROM nodes
    UNION ALL
    SELECT n.node_type, n.node_id, n.degree, 0.15 * n.seed + 0.85 * sum(s.risk / s.degree), s.step + 1
    FROM nodes n JOIN arcs a USING (node_type, node_id)
    JOIN spread s ON s.node_type = a.other_type AND s.node_id = a.other_id
    WHERE s.step < 10 GROUP BY n.node_type, n.node_id, n.degree, n.seed, s.step)
SELECT node_type, node_id, degree, risk FROM spread WHERE step = 10
"""
