"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state.

The tables are expected as views named after the inputs (``raw_docs``,
``leagues``, ``members``, ``manager_history``, ``id_requests``). Each query
is written independently of the Spark plans, from the definition of what it
returns, so that tests can compare the two. Shared steps are common table
expressions, composed below into one statement per query.
"""

from __future__ import annotations

# One row per document with its key and the reason it cannot be used (null if usable).
DOCUMENTS = """
docs AS (
  SELECT doc_id, kind, manager_id, league_id, gameweek, fetched_at, landed_at, status, body,
    CASE
      WHEN status IS NULL OR status <> 200 THEN 'status'
      WHEN NOT json_valid(body) THEN 'malformed'
      WHEN NOT coalesce(CASE kind
        WHEN 'entry' THEN json_type(CASE WHEN json_valid(body) THEN body END, '$.entry') = 'OBJECT'
        WHEN 'league' THEN json_type(CASE WHEN json_valid(body) THEN body END, '$.league') = 'OBJECT'
        WHEN 'picks' THEN json_type(CASE WHEN json_valid(body) THEN body END, '$.picks') = 'ARRAY'
        WHEN 'live' THEN json_type(CASE WHEN json_valid(body) THEN body END, '$.elements') = 'ARRAY'
        WHEN 'fixtures' THEN json_type(CASE WHEN json_valid(body) THEN body END) = 'ARRAY'
      END, false) THEN 'shape'
    END AS reason,
    CASE WHEN kind IN ('entry', 'picks') THEN manager_id END AS k_manager,
    CASE WHEN kind = 'league' THEN league_id END AS k_league,
    CASE WHEN kind IN ('fixtures', 'live', 'picks') THEN gameweek END AS k_gw
  FROM (SELECT DISTINCT * FROM raw_docs)
),
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY kind, k_manager, k_league, k_gw ORDER BY fetched_at DESC, doc_id DESC) AS rn
    FROM docs WHERE reason IS NULL)
  WHERE rn = 1
)"""

FLAT_TABLES = """
reg AS (SELECT DISTINCT manager_id FROM members WHERE manager_id IS NOT NULL),
mgr AS (
  SELECT c.k_manager AS manager_id,
    coalesce(l.league_name, '') AS league_name,
    coalesce(c.body ->> '$.entry.name', '') AS team_name,
    coalesce(c.body ->> '$.entry.player_first_name', '') AS first_name,
    coalesce(c.body ->> '$.entry.player_last_name', '') AS last_name,
    coalesce(try_cast(c.body ->> '$.entry.overall_points' AS BIGINT), 0) AS overall_points,
    coalesce(try_cast(c.body ->> '$.entry.event_points' AS BIGINT), 0) AS gw_points,
    coalesce(try_cast(c.body ->> '$.entry.league_set[0]' AS BIGINT), 0) AS league_id,
    coalesce(try_cast(c.body ->> '$.entry.transactions_event' AS BIGINT), 0) AS transactions_event,
    coalesce(try_cast(c.body ->> '$.entry.transactions_total' AS BIGINT), 0) AS transactions_total
  FROM cur c
  LEFT JOIN leagues l ON l.league_id = coalesce(try_cast(c.body ->> '$.entry.league_set[0]' AS BIGINT), 0)
  WHERE c.kind = 'entry' AND c.k_manager IN (SELECT manager_id FROM reg)
),
fh AS (
  SELECT * FROM (
    SELECT
      coalesce(try_cast(h.value ->> '$.id' AS BIGINT), 0) AS history_id,
      coalesce(try_cast(h.value ->> '$.points' AS BIGINT), 0) AS points,
      coalesce(try_cast(h.value ->> '$.total_points' AS BIGINT), 0) AS total_points,
      coalesce(try_cast(h.value ->> '$.event_transfers' AS BIGINT), 0) AS event_transfers,
      coalesce(try_cast(h.value ->> '$.points_on_bench' AS BIGINT), 0) AS points_on_bench,
      try_cast(h.value ->> '$.entry' AS BIGINT) AS manager_id,
      try_cast(h.value ->> '$.event' AS INTEGER) AS gameweek
    FROM cur c, json_each(c.body, '$.history') h
    WHERE c.kind = 'entry' AND c.k_manager IN (SELECT manager_id FROM reg))
  WHERE manager_id IS NOT NULL AND gameweek IS NOT NULL
),
picks AS (
  SELECT * FROM (
    SELECT try_cast(p.value ->> '$.element' AS BIGINT) AS player_id, c.k_manager AS manager_id,
      c.k_gw AS gameweek, coalesce(try_cast(p.value ->> '$.position' AS BIGINT), 0) AS pick_position
    FROM cur c, json_each(c.body, '$.picks') p WHERE c.kind = 'picks')
  WHERE player_id IS NOT NULL
),
stats AS (
  SELECT * FROM (
    SELECT try_cast(e.value ->> '$.id' AS BIGINT) AS player_id, c.k_gw AS gameweek,
      coalesce(try_cast(e.value ->> '$.stats.minutes' AS BIGINT), 0) AS minutes,
      coalesce(try_cast(e.value ->> '$.stats.goals_scored' AS BIGINT), 0) AS goals_scored,
      coalesce(try_cast(e.value ->> '$.stats.assists' AS BIGINT), 0) AS assists,
      coalesce(try_cast(e.value ->> '$.stats.clean_sheets' AS BIGINT), 0) AS clean_sheets,
      coalesce(try_cast(e.value ->> '$.stats.goals_conceded' AS BIGINT), 0) AS goals_conceded,
      coalesce(try_cast(e.value ->> '$.stats.own_goals' AS BIGINT), 0) AS own_goals,
      coalesce(try_cast(e.value ->> '$.stats.penalties_saved' AS BIGINT), 0) AS penalties_saved,
      coalesce(try_cast(e.value ->> '$.stats.penalties_missed' AS BIGINT), 0) AS penalties_missed,
      coalesce(try_cast(e.value ->> '$.stats.yellow_cards' AS BIGINT), 0) AS yellow_cards,
      coalesce(try_cast(e.value ->> '$.stats.red_cards' AS BIGINT), 0) AS red_cards,
      coalesce(try_cast(e.value ->> '$.stats.saves' AS BIGINT), 0) AS saves,
      coalesce(try_cast(e.value ->> '$.stats.bonus' AS BIGINT), 0) AS bonus,
      coalesce(try_cast(e.value ->> '$.stats.bps' AS BIGINT), 0) AS bps,
      coalesce(e.value ->> '$.stats.influence', '') AS influence,
      coalesce(e.value ->> '$.stats.creativity', '') AS creativity,
      coalesce(e.value ->> '$.stats.threat', '') AS threat,
      coalesce(e.value ->> '$.stats.ict_index', '') AS ict_index,
      coalesce(try_cast(e.value ->> '$.stats.total_points' AS BIGINT), 0) AS total_points
    FROM cur c, json_each(c.body, '$.elements') e WHERE c.kind = 'live')
  WHERE player_id IS NOT NULL
)"""

CLOCK = """
fx_docs AS (SELECT doc_id, gameweek AS g, fetched_at FROM docs WHERE kind = 'fixtures' AND reason IS NULL),
fx_el AS (
  SELECT d.doc_id, try_cast(e.value ->> '$.id' AS BIGINT) AS fixture_id,
    try_cast(e.value ->> '$.event' AS INTEGER) AS ev, CAST(e.key AS INTEGER) AS slot,
    coalesce(try_cast(e.value ->> '$.started' AS BOOLEAN), false) AS st,
    coalesce(try_cast(e.value ->> '$.finished' AS BOOLEAN), false) AS fin
  FROM docs d, json_each(d.body) e WHERE d.kind = 'fixtures' AND d.reason IS NULL
),
snaps AS (SELECT DISTINCT fetched_at AS t FROM fx_docs),
in_force AS (
  SELECT t, doc_id FROM (
    SELECT s.t, f.g, f.doc_id,
      row_number() OVER (PARTITION BY s.t, f.g ORDER BY f.fetched_at DESC, f.doc_id DESC) AS rn
    FROM snaps s JOIN fx_docs f ON f.fetched_at <= s.t)
  WHERE rn = 1
),
snap_el AS (SELECT i.t, e.* FROM in_force i JOIN fx_el e USING (doc_id) WHERE e.fixture_id IS NOT NULL),
first_open AS (
  SELECT t, ev, st FROM (
    SELECT t, ev, st, row_number() OVER (PARTITION BY t ORDER BY ev, slot, st) AS rn
    FROM snap_el WHERE NOT fin)
  WHERE rn = 1
),
clock AS (
  SELECT s.t AS snapshot_at,
    CAST(CASE WHEN fo.ev IS NULL THEN mx.m ELSE fo.ev - 1 END AS INTEGER) AS completed_gw,
    CAST(coalesce(fo.ev, mx.m) AS INTEGER) AS current_gw,
    CASE WHEN fo.ev IS NULL THEN true ELSE fo.st END AS started
  FROM snaps s
  LEFT JOIN first_open fo ON fo.t = s.t
  LEFT JOIN (SELECT t, max(ev) AS m FROM snap_el GROUP BY t) mx ON mx.t = s.t
),
progress AS (
  SELECT c.snapshot_at,
    CAST(count(e.fixture_id) AS BIGINT) AS n_total,
    CAST(count(e.fixture_id) FILTER (WHERE e.st) AS BIGINT) AS n_started,
    CAST(count(e.fixture_id) FILTER (WHERE NOT e.st) AS BIGINT) AS n_not_started,
    CAST(count(e.fixture_id) FILTER (WHERE e.fin) AS BIGINT) AS n_finished
  FROM clock c LEFT JOIN snap_el e ON e.t = c.snapshot_at AND e.ev = c.current_gw
  GROUP BY c.snapshot_at
),
horizons AS (
  SELECT c.*, (p.n_started > 0 AND p.n_finished < p.n_total) AS in_progress,
    CASE WHEN c.started THEN c.current_gw ELSE c.completed_gw END AS load_horizon,
    CASE WHEN (p.n_started > 0 AND p.n_finished < p.n_total) THEN c.current_gw ELSE c.completed_gw END AS gap_horizon
  FROM clock c JOIN progress p USING (snapshot_at)
),
latest AS (SELECT * FROM horizons ORDER BY snapshot_at DESC LIMIT 1)"""

HISTORY = """
gh AS (SELECT coalesce((SELECT gap_horizon FROM latest), 0) AS h),
missing AS (
  SELECT r.manager_id, g.gameweek
  FROM reg r CROSS JOIN (SELECT CAST(unnest(generate_series(1, (SELECT h FROM gh))) AS INTEGER) AS gameweek) g
  WHERE NOT EXISTS (SELECT 1 FROM manager_history s WHERE s.manager_id = r.manager_id AND s.gameweek = g.gameweek)
),
mode_full AS (
  SELECT (NOT EXISTS (SELECT 1 FROM manager_history)) OR coalesce((SELECT in_progress FROM latest), false) AS f
),
incoming AS (
  SELECT fh.* FROM fh
  WHERE (SELECT f FROM mode_full)
     OR EXISTS (SELECT 1 FROM missing m WHERE m.manager_id = fh.manager_id AND m.gameweek = fh.gameweek)
),
synced AS (
  SELECT history_id, points, total_points, event_transfers, points_on_bench, manager_id, gameweek FROM incoming
  UNION ALL
  SELECT s.history_id, s.points, s.total_points, s.event_transfers, s.points_on_bench, s.manager_id, s.gameweek
  FROM manager_history s
  WHERE NOT EXISTS (SELECT 1 FROM incoming i WHERE i.manager_id = s.manager_id AND i.gameweek = s.gameweek)
)"""

STANDINGS = """
lg AS (SELECT max(gameweek) AS l FROM synced),
elig AS (SELECT * FROM mgr WHERE manager_id IN (SELECT manager_id FROM synced WHERE gameweek = (SELECT l FROM lg))),
ranked AS (SELECT *, CAST(rank() OVER (ORDER BY overall_points DESC) AS INTEGER) AS pos FROM elig),
tot AS (
  SELECT p.manager_id, CAST(sum(s.minutes) AS BIGINT) AS mp, CAST(sum(s.goals_scored) AS BIGINT) AS gs,
    CAST(sum(s.assists) AS BIGINT) AS a, CAST(sum(s.clean_sheets) AS BIGINT) AS cs
  FROM picks p JOIN stats s USING (player_id, gameweek) GROUP BY p.manager_id
),
form AS (
  SELECT manager_id, max(points) AS best_gw, min(points) AS worst_gw,
    CAST(CAST(sign(sum(points)) * ((2000 * abs(sum(points)) + count(*)) // (2 * count(*))) AS DECIMAL(23, 0))
      * CAST(0.001 AS DECIMAL(4, 3)) AS DECIMAL(20, 3)) AS avg_gw
  FROM synced GROUP BY manager_id
),
rows AS (
  SELECT r.manager_id, r.league_id, r.pos, r.league_name AS league,
    upper(replace(r.team_name, 'ß', 'ss')) AS team_name,
    upper(replace(r.first_name || ' ' || substr(r.last_name, 1, 1), 'ß', 'ss')) AS manager,
    r.gw_points AS gw, r.overall_points AS pts, t.mp, t.gs, t.a, t.cs, f.best_gw, f.worst_gw, f.avg_gw
  FROM ranked r JOIN tot t USING (manager_id) JOIN form f USING (manager_id)
)"""

_STANDINGS_COLUMNS = "manager_id, pos, league, team_name, manager, gw, pts, dif, mp, gs, a, cs, best_gw, worst_gw, avg_gw"


def _with(*blocks: str) -> str:
    return "WITH " + ",".join(blocks)


# Unusable documents with the reason.
QUARANTINE_BAD_DOCUMENTS = _with(DOCUMENTS) + """
SELECT doc_id, kind, status, fetched_at, reason FROM docs WHERE reason IS NOT NULL"""

# Newest valid document per key and the number of fetches of the key.
CURRENT_DOCUMENTS = _with(DOCUMENTS) + """
SELECT c.kind, c.k_manager AS manager_id, c.k_league AS league_id, c.k_gw AS gameweek, c.doc_id, c.fetched_at,
  n.n AS n_fetches
FROM cur c JOIN (
  SELECT kind, k_manager, k_league, k_gw, CAST(count(DISTINCT doc_id) AS BIGINT) AS n FROM docs GROUP BY ALL) n
ON c.kind = n.kind AND c.k_manager IS NOT DISTINCT FROM n.k_manager
  AND c.k_league IS NOT DISTINCT FROM n.k_league AND c.k_gw IS NOT DISTINCT FROM n.k_gw"""

SUCCESSFUL_RESPONSES = """
SELECT DISTINCT doc_id, kind, manager_id, league_id, gameweek, fetched_at, landed_at, status, body
FROM raw_docs WHERE status = 200"""

FLATTEN_MANAGERS = _with(DOCUMENTS, FLAT_TABLES) + "\nSELECT * FROM mgr"
FLATTEN_HISTORY = _with(DOCUMENTS, FLAT_TABLES) + "\nSELECT * FROM fh"
FLATTEN_PICKS = _with(DOCUMENTS, FLAT_TABLES) + "\nSELECT * FROM picks"
FLATTEN_PLAYER_STATS = _with(DOCUMENTS, FLAT_TABLES) + "\nSELECT * FROM stats"

FLATTEN_FIXTURES = _with(DOCUMENTS) + """
SELECT * FROM (
  SELECT d.doc_id, d.fetched_at, try_cast(e.value ->> '$.id' AS BIGINT) AS fixture_id,
    try_cast(e.value ->> '$.event' AS INTEGER) AS gameweek, CAST(e.key AS INTEGER) AS slot,
    coalesce(try_cast(e.value ->> '$.started' AS BOOLEAN), false) AS started,
    coalesce(try_cast(e.value ->> '$.finished' AS BOOLEAN), false) AS finished
  FROM docs d, json_each(d.body) e WHERE d.kind = 'fixtures' AND d.reason IS NULL)
WHERE fixture_id IS NOT NULL"""

LEAGUE_MEMBER_IDS = _with(DOCUMENTS) + """
SELECT DISTINCT c.k_league AS league_id, try_cast(m.value ->> '$.entry_id' AS BIGINT) AS manager_id
FROM cur c, json_each(c.body, '$.league_entries') m
WHERE c.kind = 'league' AND try_cast(m.value ->> '$.entry_id' AS BIGINT) IS NOT NULL"""

CURRENT_GAMEWEEK = _with(DOCUMENTS, CLOCK) + "\nSELECT * FROM clock"
GAMEWEEK_PROGRESS = _with(DOCUMENTS, CLOCK) + """
SELECT *, (n_started > 0 AND n_finished < n_total) AS in_progress FROM progress"""
REFRESH_HORIZONS = _with(DOCUMENTS, CLOCK) + """
SELECT snapshot_at, completed_gw, current_gw, started, in_progress, load_horizon, gap_horizon FROM horizons"""
REFRESH_DUE = _with(DOCUMENTS, CLOCK) + """
SELECT snapshot_at, in_progress,
  coalesce(lag(in_progress) OVER (ORDER BY snapshot_at), true) AS refresh_due FROM horizons"""

PENDING_REQUESTS = _with(DOCUMENTS, CLOCK) + """
SELECT gameweek, '/api/fixtures?event=' || gameweek AS path FROM (
  SELECT CAST(g AS INTEGER) AS gameweek FROM range(1, 39) r(g)
  WHERE g NOT IN (SELECT gameweek FROM docs WHERE kind = 'fixtures' AND reason IS NULL AND gameweek IS NOT NULL)
  UNION
  SELECT current_gw FROM latest)"""

LATEST_GAMEWEEK = "SELECT CAST(max(gameweek) AS INTEGER) AS gameweek FROM manager_history"

MISSING_GAMEWEEKS = _with(DOCUMENTS, FLAT_TABLES, CLOCK, HISTORY) + "\nSELECT manager_id, gameweek FROM missing"

MANAGERS_WITH_GAPS = _with(DOCUMENTS, FLAT_TABLES, CLOCK, HISTORY) + """
SELECT manager_id, CAST(count(*) AS BIGINT) AS n_rows FROM manager_history GROUP BY manager_id
HAVING count(*) < (SELECT h FROM gh)"""

BACKFILL_HISTORY = _with(DOCUMENTS, FLAT_TABLES, CLOCK, HISTORY) + """
SELECT fh.* FROM fh WHERE EXISTS (
  SELECT 1 FROM missing m WHERE m.manager_id = fh.manager_id AND m.gameweek = fh.gameweek)"""

SYNC_HISTORY = _with(DOCUMENTS, FLAT_TABLES, CLOCK, HISTORY) + "\nSELECT * FROM synced"

HISTORY_RECONCILIATION = _with(DOCUMENTS, FLAT_TABLES) + """
SELECT coalesce(s.manager_id, f.manager_id) AS manager_id, coalesce(s.gameweek, f.gameweek) AS gameweek,
  CAST(coalesce(s.n, 0) AS BIGINT) AS n_stored, s.lo AS stored_min, s.hi AS stored_max, f.p AS fetched_points,
  CASE WHEN s.n IS NULL THEN 'fetched_only' WHEN f.p IS NULL THEN 'stored_only'
       WHEN s.lo = f.p AND s.hi = f.p THEN 'match' ELSE 'changed' END AS status
FROM (SELECT manager_id, gameweek, count(*) AS n, min(points) AS lo, max(points) AS hi
      FROM manager_history GROUP BY ALL) s
FULL OUTER JOIN (SELECT manager_id, gameweek, max(points) AS p FROM fh GROUP BY ALL) f
  ON s.manager_id = f.manager_id AND s.gameweek = f.gameweek"""

PARSE_MANAGER_IDS = """
SELECT request_id, arg_index, manager_text,
  CASE WHEN regexp_full_match(manager_text, '[+-]?[0-9]+') THEN try_cast(manager_text AS BIGINT) END AS manager_id,
  coalesce(regexp_full_match(manager_text, '[+-]?[0-9]+') AND try_cast(manager_text AS BIGINT) IS NOT NULL, false)
    AS valid
FROM id_requests"""

REGISTERED_MANAGERS = "SELECT DISTINCT manager_id FROM members WHERE manager_id IS NOT NULL"

MANAGER_REGISTERED = """
WITH ids AS (
  SELECT DISTINCT try_cast(manager_text AS BIGINT) AS manager_id FROM id_requests
  WHERE regexp_full_match(manager_text, '[+-]?[0-9]+') AND try_cast(manager_text AS BIGINT) IS NOT NULL)
SELECT manager_id, manager_id IN (SELECT manager_id FROM members WHERE manager_id IS NOT NULL) AS registered
FROM ids"""

LEAGUE_SUMMARY = """
WITH ids AS (
  SELECT league_id FROM raw_docs WHERE league_id IS NOT NULL
  UNION SELECT league_id FROM leagues WHERE league_id IS NOT NULL)
SELECT i.league_id, i.league_id IN (SELECT league_id FROM leagues WHERE league_id IS NOT NULL) AS registered,
  CAST((SELECT count(DISTINCT manager_id) FROM members m WHERE m.league_id = i.league_id) AS BIGINT) AS n_managers
FROM ids i"""

TABLE_STATUS = """
SELECT 'raw_docs' AS table_name, CAST(count(*) AS BIGINT) AS n_rows, count(*) = 0 AS is_empty FROM raw_docs
UNION ALL SELECT 'leagues', count(*), count(*) = 0 FROM leagues
UNION ALL SELECT 'members', count(*), count(*) = 0 FROM members
UNION ALL SELECT 'manager_history', count(*), count(*) = 0 FROM manager_history
UNION ALL SELECT 'id_requests', count(*), count(*) = 0 FROM id_requests"""

RESOLVE_LEAGUE = _with(DOCUMENTS) + """,
newest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY manager_id ORDER BY fetched_at DESC, doc_id DESC) AS rn
    FROM docs WHERE kind = 'entry' AND manager_id IS NOT NULL)
  WHERE rn = 1)
SELECT manager_id,
  (reason IS NULL AND coalesce(json_array_length(CASE WHEN reason IS NULL THEN body END, '$.entry.league_set'), 0) >= 1)
    AS valid,
  CASE WHEN reason IS NULL AND coalesce(json_array_length(CASE WHEN reason IS NULL THEN body END, '$.entry.league_set'), 0) >= 1
    THEN coalesce(try_cast(body ->> '$.entry.league_set[0]' AS BIGINT), 0) ELSE 0 END AS league_id
FROM newest"""

PICK_STATS = _with(DOCUMENTS, FLAT_TABLES) + """
SELECT p.manager_id, p.gameweek, p.pick_position, p.player_id, s.minutes, s.goals_scored, s.assists,
  s.clean_sheets, s.total_points
FROM picks p JOIN stats s USING (player_id, gameweek)"""

PICKED_PLAYER_STATS = _with(DOCUMENTS, FLAT_TABLES) + """
SELECT * FROM stats WHERE player_id IN (SELECT player_id FROM picks)"""

SQUAD_TOTALS = _with(DOCUMENTS, FLAT_TABLES) + """
SELECT p.manager_id, CAST(sum(s.minutes) AS BIGINT) AS mp, CAST(sum(s.goals_scored) AS BIGINT) AS gs,
  CAST(sum(s.assists) AS BIGINT) AS a, CAST(sum(s.clean_sheets) AS BIGINT) AS cs
FROM picks p JOIN stats s USING (player_id, gameweek) GROUP BY p.manager_id"""

TOP_PLAYERS = _with(DOCUMENTS, FLAT_TABLES) + """
SELECT CAST(row_number() OVER (ORDER BY season_points DESC, player_id) AS INTEGER) AS rank_no, * FROM (
  SELECT player_id, CAST(sum(total_points) AS BIGINT) AS season_points, CAST(sum(minutes) AS BIGINT) AS minutes
  FROM stats GROUP BY player_id)
ORDER BY season_points DESC, player_id LIMIT 20"""

PLAYER_OWNERSHIP = _with(DOCUMENTS, FLAT_TABLES) + """
SELECT p.player_id, p.gameweek, CAST(count(DISTINCT p.manager_id) AS BIGINT) AS n_squads,
  CAST(count(DISTINCT m.league_id) AS BIGINT) AS n_leagues,
  CAST(count(DISTINCT p.manager_id) FILTER (WHERE p.pick_position BETWEEN 1 AND 11) AS BIGINT) AS n_starting
FROM picks p JOIN mgr m USING (manager_id) GROUP BY p.player_id, p.gameweek"""

RANK_BY_GAMEWEEK = _with(DOCUMENTS, FLAT_TABLES) + """,
cum AS (
  SELECT manager_id, gameweek,
    CAST(sum(points) OVER (PARTITION BY manager_id ORDER BY gameweek RANGE UNBOUNDED PRECEDING) AS BIGINT) AS cum_points
  FROM fh)
SELECT manager_id, gameweek, cum_points,
  CAST(rank() OVER (PARTITION BY gameweek ORDER BY cum_points DESC) AS INTEGER) AS overall_rank
FROM cum"""

ROLLING_FORM = _with(DOCUMENTS, FLAT_TABLES) + """
SELECT manager_id, gameweek,
  CAST(count(*) OVER w AS BIGINT) AS n_window, CAST(avg(points) OVER w AS DOUBLE) AS form5
FROM fh WINDOW w AS (PARTITION BY manager_id ORDER BY gameweek RANGE BETWEEN 4 PRECEDING AND CURRENT ROW)"""

LEAGUE_STRENGTH = _with(DOCUMENTS, FLAT_TABLES) + """
SELECT m.league_id, h.gameweek, max(m.league_name) AS league_name,
  CAST(count(DISTINCT h.manager_id) AS BIGINT) AS n_managers, CAST(avg(h.points) AS DOUBLE) AS mean_points,
  max(h.points) AS max_points
FROM fh h JOIN mgr m USING (manager_id) GROUP BY m.league_id, h.gameweek"""

SQUAD_CHANGES = _with(DOCUMENTS, FLAT_TABLES) + """,
sq AS (SELECT DISTINCT manager_id, gameweek, player_id FROM picks),
wk AS (SELECT DISTINCT manager_id, gameweek FROM picks)
SELECT w.manager_id, w.gameweek,
  CAST((SELECT count(*) FROM sq a WHERE a.manager_id = w.manager_id AND a.gameweek = w.gameweek
        AND NOT EXISTS (SELECT 1 FROM sq b WHERE b.manager_id = a.manager_id AND b.gameweek = a.gameweek - 1
                        AND b.player_id = a.player_id)) AS BIGINT) AS n_in,
  CAST((SELECT count(*) FROM sq b WHERE b.manager_id = w.manager_id AND b.gameweek = w.gameweek - 1
        AND NOT EXISTS (SELECT 1 FROM sq a WHERE a.manager_id = b.manager_id AND a.gameweek = w.gameweek
                        AND a.player_id = b.player_id)) AS BIGINT) AS n_out
FROM wk w JOIN wk p ON p.manager_id = w.manager_id AND p.gameweek = w.gameweek - 1"""

LANDING_FRESHNESS = """
SELECT kind, date_trunc('hour', fetched_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour,
  CAST(count(*) AS BIGINT) AS n_docs,
  CAST(count(*) FILTER (WHERE status <> 200) AS BIGINT) AS n_failed,
  CAST(max(trunc((epoch_us(landed_at) - epoch_us(fetched_at)) / 1000000)) AS BIGINT) AS max_delay_s,
  CAST(count(*) FILTER (WHERE epoch_us(landed_at) - epoch_us(fetched_at) > 3600000000) AS BIGINT) AS n_late
FROM (SELECT DISTINCT doc_id, kind, status, fetched_at, landed_at FROM raw_docs) GROUP BY ALL"""

CURRENT_MANAGERS = _with(DOCUMENTS, FLAT_TABLES, CLOCK, HISTORY) + """
SELECT * FROM mgr WHERE manager_id IN (
  SELECT manager_id FROM synced WHERE gameweek = (SELECT max(gameweek) FROM synced))"""

GAMEWEEK_FORM = _with(DOCUMENTS, FLAT_TABLES, CLOCK, HISTORY, STANDINGS) + "\nSELECT * FROM form"

RANK_MANAGERS = _with(DOCUMENTS, FLAT_TABLES, CLOCK, HISTORY, STANDINGS) + """
SELECT manager_id, overall_points AS pts, pos FROM ranked"""

POINTS_GAP = _with(DOCUMENTS, FLAT_TABLES, CLOCK, HISTORY, STANDINGS) + """
SELECT manager_id, overall_points AS pts, gw_points AS gw,
  coalesce(overall_points - lag(overall_points) OVER (ORDER BY overall_points DESC, gw_points, manager_id), 0) AS dif
FROM elig"""

DISPLAY_LABELS = _with(DOCUMENTS, FLAT_TABLES) + """
SELECT manager_id, upper(replace(team_name, 'ß', 'ss')) AS team_name,
  upper(replace(first_name || ' ' || substr(last_name, 1, 1), 'ß', 'ss')) AS manager
FROM mgr"""

COMBINED_STANDINGS = _with(DOCUMENTS, FLAT_TABLES, CLOCK, HISTORY, STANDINGS) + f"""
SELECT {_STANDINGS_COLUMNS} FROM (
  SELECT *, coalesce(pts - lag(pts) OVER (ORDER BY pts DESC, gw, manager_id), 0) AS dif FROM rows)"""

LEAGUE_STANDINGS_ALL_REGISTERED = _with(DOCUMENTS, FLAT_TABLES, CLOCK, HISTORY, STANDINGS) + """
SELECT manager_id, league_id, pos, league, team_name, manager, gw, pts,
  coalesce(pts - lag(pts) OVER (ORDER BY pts DESC, gw, manager_id), 0) AS dif,
  mp, gs, a, cs, best_gw, worst_gw, avg_gw
FROM rows WHERE league_id IN (SELECT league_id FROM leagues)"""

ALL_LEAGUE_TABLES = _with(DOCUMENTS, FLAT_TABLES, CLOCK, HISTORY, STANDINGS) + """
SELECT manager_id, league_id, pos, league, team_name, manager, gw, pts,
  coalesce(pts - lag(pts) OVER (PARTITION BY league_id ORDER BY pts DESC, gw, manager_id), 0) AS dif,
  mp, gs, a, cs, best_gw, worst_gw, avg_gw
FROM rows"""

SORT_STANDINGS_BY_POINTS = _with(DOCUMENTS, FLAT_TABLES, CLOCK, HISTORY, STANDINGS) + f""",
combined AS (SELECT *, coalesce(pts - lag(pts) OVER (ORDER BY pts DESC, gw, manager_id), 0) AS dif FROM rows)
SELECT CAST(row_number() OVER (ORDER BY pts DESC, gw, manager_id) AS BIGINT) AS row_no, {_STANDINGS_COLUMNS}
FROM combined"""

PAGE_STANDINGS_FIRST = SORT_STANDINGS_BY_POINTS + "\nORDER BY row_no LIMIT 10"


COMPACT_LANDING = _with(DOCUMENTS) + """,
valid AS (
  SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY landed_at) AS copy FROM docs WHERE reason IS NULL
),
compared AS (
  SELECT *, lag(body) OVER (PARTITION BY kind, k_manager, k_league, k_gw ORDER BY fetched_at, doc_id) AS before
  FROM valid WHERE copy = 1
)
SELECT doc_id, kind, manager_id, league_id, gameweek, fetched_at, landed_at, status, body
FROM compared WHERE before IS NULL OR before <> body"""

ALL_PLAY_TABLE = _with(DOCUMENTS, FLAT_TABLES) + """,
played AS (
  SELECT m.league_id, m.manager_id, h.gameweek, max(h.points) AS points
  FROM fh h JOIN mgr m USING (manager_id) WHERE m.league_id <> 0 GROUP BY ALL
),
met AS (
  SELECT a.manager_id, a.league_id, count(*) FILTER (a.points > b.points) AS n_won,
    count(*) FILTER (a.points = b.points) AS n_drawn, count(*) FILTER (a.points < b.points) AS n_lost
  FROM played a LEFT JOIN played b
    ON a.league_id = b.league_id AND a.gameweek = b.gameweek AND a.manager_id <> b.manager_id
  GROUP BY ALL
)
SELECT manager_id, league_id,
  CAST(rank() OVER (PARTITION BY league_id ORDER BY 3 * n_won + n_drawn DESC) AS INTEGER) AS pos,
  n_won, n_drawn, n_lost, 3 * n_won + n_drawn AS match_points
FROM met"""

MANAGER_PROFILE_CHANGES = """
WITH entries AS (
  SELECT doc_id, manager_id, fetched_at, status, body FROM entry_archive
  UNION ALL SELECT doc_id, manager_id, fetched_at, status, body FROM raw_docs WHERE kind = 'entry'
),
named AS (
  SELECT manager_id, fetched_at, doc_id, coalesce(body ->> '$.entry.name', '') AS team_name,
    coalesce(body ->> '$.entry.player_first_name', '') AS first_name,
    coalesce(body ->> '$.entry.player_last_name', '') AS last_name
  FROM (SELECT * FROM entries WHERE status = 200 AND json_valid(body))
  WHERE json_type(body, '$.entry') = 'OBJECT' AND manager_id IN (SELECT manager_id FROM members)
),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY manager_id ORDER BY fetched_at, doc_id) AS from_first,
    row_number() OVER (PARTITION BY manager_id ORDER BY fetched_at DESC, doc_id DESC) AS from_newest
  FROM named
)
SELECT o.manager_id, o.fetched_at AS first_fetched_at, n.fetched_at AS newest_fetched_at,
  o.team_name AS old_team_name, n.team_name AS new_team_name, o.first_name AS old_first_name,
  n.first_name AS new_first_name, o.last_name AS old_last_name, n.last_name AS new_last_name
FROM placed o JOIN placed n ON o.manager_id = n.manager_id AND o.from_first = 1 AND n.from_newest = 1
WHERE (o.team_name, o.first_name, o.last_name) <> (n.team_name, n.first_name, n.last_name)"""


OWNERSHIP_SPELLS = f"""
WITH {DOCUMENTS}, {FLAT_TABLES},
held AS (
  SELECT p.manager_id, m.league_id, p.player_id, p.gameweek, bool_or(p.pick_position BETWEEN 1 AND 11) AS started
  FROM picks p JOIN mgr m USING (manager_id) WHERE p.gameweek IS NOT NULL GROUP BY ALL
),
squads AS (
  SELECT manager_id, gameweek, lag(gameweek) OVER (PARTITION BY manager_id ORDER BY gameweek) AS before
  FROM (SELECT DISTINCT manager_id, gameweek FROM held)
),
starts AS (
  SELECT h.* FROM held h JOIN squads s USING (manager_id, gameweek)
  WHERE NOT EXISTS (
    SELECT 1 FROM held o WHERE o.manager_id = h.manager_id AND o.player_id = h.player_id AND o.gameweek = s.before)
),
spans AS (
  SELECT *, lead(gameweek, 1, 1000) OVER (PARTITION BY manager_id, player_id ORDER BY gameweek) AS next_start FROM starts
),
scored AS (SELECT player_id, gameweek, sum(total_points) AS points FROM stats GROUP BY ALL),
spells AS (
  SELECT s.manager_id, s.player_id, s.gameweek AS first_gameweek, max(h.gameweek) AS last_gameweek, s.league_id,
    count(*) AS n_gameweeks, CAST(coalesce(sum(p.points) FILTER (h.started), 0) AS BIGINT) AS points
  FROM spans s
  JOIN held h ON h.manager_id = s.manager_id AND h.player_id = s.player_id AND h.gameweek >= s.gameweek
    AND h.gameweek < s.next_start
  LEFT JOIN scored p ON p.player_id = h.player_id AND p.gameweek = h.gameweek
  GROUP BY s.manager_id, s.player_id, s.gameweek, s.league_id
),
previous AS (
  SELECT s.manager_id, s.player_id, s.first_gameweek, o.manager_id AS previous_manager_id
  FROM spells s JOIN held o ON o.league_id = s.league_id AND o.player_id = s.player_id
    AND o.manager_id <> s.manager_id AND o.gameweek < s.first_gameweek
  WHERE s.league_id <> 0
  QUALIFY row_number() OVER (
    PARTITION BY s.manager_id, s.player_id, s.first_gameweek ORDER BY o.gameweek DESC, o.manager_id) = 1
)
SELECT s.*, p.previous_manager_id FROM spells s LEFT JOIN previous p USING (manager_id, player_id, first_gameweek)"""


LEAGUE_GROUPS = f"""
WITH RECURSIVE {DOCUMENTS},
pairs AS (
  SELECT league_id, manager_id FROM members
  UNION SELECT k_league, try_cast(m.value ->> '$.entry_id' AS BIGINT)
  FROM cur, json_each(cur.body, '$.league_entries') m WHERE cur.kind = 'league'
  UNION SELECT try_cast(l.value ->> '$' AS BIGINT), k_manager
  FROM cur, json_each(cur.body, '$.entry.league_set') l WHERE cur.kind = 'entry'
),
known AS (SELECT * FROM pairs WHERE league_id IS NOT NULL AND manager_id IS NOT NULL),
links AS (SELECT DISTINCT a.league_id AS a, b.league_id AS b FROM known a JOIN known b USING (manager_id)),
reached(league_id, other) AS (
  SELECT a, b FROM links UNION SELECT r.league_id, l.b FROM reached r JOIN links l ON l.a = r.other
),
groups AS (SELECT league_id, min(other) AS group_id FROM reached GROUP BY league_id)
SELECT g.league_id, g.group_id, s.n_leagues, s.n_managers
FROM groups g JOIN (
  SELECT group_id, count(DISTINCT league_id) AS n_leagues, count(DISTINCT manager_id) AS n_managers
  FROM known JOIN groups USING (league_id) GROUP BY group_id) s USING (group_id)"""


def reference_sql() -> dict[str, str]:
    """Query name to reference SQL, for the jobs whose default parameters SQL states."""
    return {
        "quarantine_bad_documents": QUARANTINE_BAD_DOCUMENTS,
        "current_documents": CURRENT_DOCUMENTS,
        "successful_responses": SUCCESSFUL_RESPONSES,
        "flatten_managers": FLATTEN_MANAGERS,
        "flatten_history": FLATTEN_HISTORY,
        "flatten_picks": FLATTEN_PICKS,
        "flatten_player_stats": FLATTEN_PLAYER_STATS,
        "flatten_fixtures": FLATTEN_FIXTURES,
        "league_member_ids": LEAGUE_MEMBER_IDS,
        "current_gameweek": CURRENT_GAMEWEEK,
        "gameweek_progress": GAMEWEEK_PROGRESS,
        "refresh_horizons": REFRESH_HORIZONS,
        "refresh_due": REFRESH_DUE,
        "pending_requests": PENDING_REQUESTS,
        "latest_gameweek": LATEST_GAMEWEEK,
        "missing_gameweeks": MISSING_GAMEWEEKS,
        "managers_with_gaps": MANAGERS_WITH_GAPS,
        "backfill_history": BACKFILL_HISTORY,
        "sync_history": SYNC_HISTORY,
        "history_reconciliation": HISTORY_RECONCILIATION,
        "parse_manager_ids": PARSE_MANAGER_IDS,
        "registered_managers": REGISTERED_MANAGERS,
        "manager_registered": MANAGER_REGISTERED,
        "league_summary": LEAGUE_SUMMARY,
        "table_status": TABLE_STATUS,
        "resolve_league": RESOLVE_LEAGUE,
        "pick_stats": PICK_STATS,
        "picked_player_stats": PICKED_PLAYER_STATS,
        "squad_totals": SQUAD_TOTALS,
        "top_players": TOP_PLAYERS,
        "player_ownership": PLAYER_OWNERSHIP,
        "rank_by_gameweek": RANK_BY_GAMEWEEK,
        "rolling_form": ROLLING_FORM,
        "league_strength": LEAGUE_STRENGTH,
        "squad_changes": SQUAD_CHANGES,
        "landing_freshness": LANDING_FRESHNESS,
        "current_managers": CURRENT_MANAGERS,
        "gameweek_form": GAMEWEEK_FORM,
        "rank_managers": RANK_MANAGERS,
        "points_gap": POINTS_GAP,
        "display_labels": DISPLAY_LABELS,
        "combined_standings": COMBINED_STANDINGS,
        "league_standings": LEAGUE_STANDINGS_ALL_REGISTERED,
        "all_league_tables": ALL_LEAGUE_TABLES,
        "sort_standings": SORT_STANDINGS_BY_POINTS,
        "page_standings": PAGE_STANDINGS_FIRST,
        "compact_landing": COMPACT_LANDING,
        "all_play_table": ALL_PLAY_TABLE,
        "ownership_spells": OWNERSHIP_SPELLS,
        "league_groups": LEAGUE_GROUPS,
        "manager_profile_changes": MANAGER_PROFILE_CHANGES,
    }
