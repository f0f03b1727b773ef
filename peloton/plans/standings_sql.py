"""Expected-result SQL (DuckDB dialect) stating what the standings queries return.

Each constant is a self-contained query over views named after the race
tables. Tests run them in DuckDB and compare with the Spark results. They
spell out the rules plainly, so they also document the semantics.
"""

DURATION_RE = r"([0-9]+):([0-5][0-9]):([0-5][0-9])(\.([0-9]{1,6}))?"


def duration_us_sql(t: str) -> str:
    """SQL for the microseconds of duration text, null when malformed."""
    return (
        f"CASE WHEN regexp_full_match({t}, '{DURATION_RE}') THEN "
        f"(TRY_CAST(regexp_extract({t}, '{DURATION_RE}', 1) AS BIGINT) * 3600 "
        f"+ CAST(regexp_extract({t}, '{DURATION_RE}', 2) AS BIGINT) * 60 "
        f"+ CAST(regexp_extract({t}, '{DURATION_RE}', 3) AS BIGINT)) * 1000000 "
        f"+ CAST(rpad(regexp_extract({t}, '{DURATION_RE}', 5), 6, '0') AS BIGINT) END"
    )


def duration_text_sql(x: str) -> str:
    """SQL rendering microseconds like Python's str(timedelta)."""
    day = "86400000000"
    r = f"((({x}) % {day} + {day}) % {day})"
    d = f"((({x}) - {r}) // {day})"
    return (
        f"CASE WHEN ({x}) IS NULL THEN NULL ELSE "
        f"(CASE WHEN {d} <> 0 THEN CAST({d} AS VARCHAR) || CASE WHEN abs({d}) = 1 THEN ' day, ' ELSE ' days, ' END ELSE '' END)"
        f" || CAST({r} // 3600000000 AS VARCHAR) || ':' || lpad(CAST(({r} // 60000000) % 60 AS VARCHAR), 2, '0')"
        f" || ':' || lpad(CAST(({r} // 1000000) % 60 AS VARCHAR), 2, '0')"
        f" || CASE WHEN {r} % 1000000 <> 0 THEN '.' || lpad(CAST({r} % 1000000 AS VARCHAR), 6, '0') ELSE '' END END"
    )


CURRENT_RESULTS_CTE = """
current_results AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY race_id, stage, bib ORDER BY received_at DESC, result_id DESC) AS rn
    FROM stage_results) WHERE rn = 1
)"""

CURRENT_ROSTER_CTE = """
latest_riders AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY race_id, bib ORDER BY registered_at DESC, rider_id DESC) AS rn
    FROM riders WHERE bib IS NOT NULL) WHERE rn = 1
),
roster_aliases AS (SELECT DISTINCT label, category FROM category_aliases WHERE kind = 'roster'),
current_roster AS (
  SELECT r.race_id, r.bib, r.rider_id, r.chip, r.first_name, r.last_name, r.team, r.uci_id, r.rider_class,
         coalesce(a.category, r.rider_class) AS category, r.registered_at
  FROM latest_riders r LEFT JOIN roster_aliases a ON r.rider_class = a.label
)"""

STAGE_TIMES_CTE = f"""
stage_times AS (
  SELECT race_id, stage, bib, category, laps, status, last_name, first_name,
         CASE WHEN time_text IS NULL THEN 32400000000 ELSE {duration_us_sql('time_text')} END AS time_us
  FROM current_results
),
stage_benchmarks AS (
  SELECT race_id, stage, category, min(time_us) AS best_us, max(laps) AS best_laps
  FROM stage_times WHERE time_us IS NOT NULL GROUP BY race_id, stage, category
),
lap_adjusted AS (
  SELECT t.*, CASE WHEN t.laps IS NOT NULL AND t.laps < b.best_laps
      THEN t.time_us + (2 * (b.best_laps - t.laps) * b.best_us + b.best_laps) // (2 * b.best_laps)
      ELSE t.time_us END AS adjusted_us
  FROM stage_times t JOIN stage_benchmarks b
    ON t.race_id = b.race_id AND t.stage = b.stage AND t.category IS NOT DISTINCT FROM b.category
  WHERE t.time_us IS NOT NULL
)"""


def _awards_cte(by_type: bool) -> str:
    extra = " AND s.prize_type = p.prize_type" if by_type else ""
    return f"""
chip_owners AS (
  SELECT race_id, chip, count(*) AS n_bibs, max(bib) AS chosen_bib FROM current_roster
  WHERE chip IS NOT NULL GROUP BY race_id, chip
),
placings AS (
  SELECT p.race_id, p.stage, p.category, p.prize_type, p.lap, p.place, coalesce(p.bib, o.chosen_bib) AS bib
  FROM raw_placings p LEFT JOIN chip_owners o ON p.race_id = o.race_id AND p.chip = o.chip
  WHERE (p.bib IS NOT NULL OR p.chip IS NOT NULL) AND coalesce(p.bib, o.chosen_bib) IS NOT NULL
),
awards AS (
  SELECT s.race_id, s.stage, s.category, s.prize_type, s.lap, s.place, p.bib, s.credit, s.unit,
         r.first_name, r.last_name
  FROM prize_schedule s
  JOIN placings p ON s.race_id = p.race_id AND s.stage = p.stage AND s.category = p.category
                 AND s.lap = p.lap AND s.place = p.place{extra}
  JOIN current_roster r ON r.race_id = p.race_id AND r.bib = p.bib
),
points_totals AS (
  SELECT race_id, category, prize_type, bib, any_value(first_name) AS first_name,
         any_value(last_name) AS last_name, CAST(sum(credit) AS BIGINT) AS points
  FROM awards GROUP BY race_id, category, prize_type, bib
)"""


NET_TIMES_CTE = """
stage_bonuses AS (
  SELECT race_id, stage, bib, CAST(sum(credit) AS BIGINT) * 1000000 AS bonus_us
  FROM awards WHERE prize_type = 'Zeit' GROUP BY race_id, stage, bib
),
rider_bonuses AS (
  SELECT race_id, bib, CAST(sum(credit) AS BIGINT) * 1000000 AS bonus_us
  FROM awards WHERE prize_type = 'Zeit' GROUP BY race_id, bib
),
stage_net AS (
  SELECT a.race_id, a.stage, a.bib, a.category, a.last_name, a.first_name, a.time_us, a.adjusted_us,
         coalesce(b.bonus_us, 0) AS bonus_us,
         a.time_us - coalesce(b.bonus_us, 0) AS net_us, a.adjusted_us - coalesce(b.bonus_us, 0) AS net_laps_us
  FROM lap_adjusted a LEFT JOIN stage_bonuses b ON a.race_id = b.race_id AND a.stage = b.stage AND a.bib = b.bib
),
overall_times AS (
  SELECT race_id, bib, arg_min_null(category, stage) AS category, arg_min_null(last_name, stage) AS last_name,
         arg_min_null(first_name, stage) AS first_name, CAST(sum(time_us) AS BIGINT) AS total_us,
         CAST(sum(adjusted_us) AS BIGINT) AS total_laps_us, CAST(count(*) AS INTEGER) AS stages_counted
  FROM lap_adjusted GROUP BY race_id, bib
),
overall_net AS (
  SELECT o.race_id, o.bib, o.category, o.last_name, o.first_name, o.total_us, o.total_laps_us,
         coalesce(b.bonus_us, 0) AS bonus_us, o.total_us - coalesce(b.bonus_us, 0) AS net_us,
         o.total_laps_us - coalesce(b.bonus_us, 0) AS net_laps_us, o.stages_counted
  FROM overall_times o LEFT JOIN rider_bonuses b ON o.race_id = b.race_id AND o.bib = b.bib
),
with_team AS (
  SELECT n.race_id, n.bib, n.category, r.team, n.net_us, n.net_laps_us, n.stages_counted
  FROM overall_net n JOIN current_roster r ON n.race_id = r.race_id AND n.bib = r.bib
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


_BASE = _with(CURRENT_RESULTS_CTE, CURRENT_ROSTER_CTE, STAGE_TIMES_CTE, _awards_cte(False), NET_TIMES_CTE)
_BASE_BY_TYPE = _with(CURRENT_RESULTS_CTE, CURRENT_ROSTER_CTE, STAGE_TIMES_CTE, _awards_cte(True))

MERGE_RESULT_CORRECTIONS_SQL = _with(CURRENT_RESULTS_CTE) + "SELECT * FROM current_results"
CURRENT_ROSTER_SQL = _with(CURRENT_ROSTER_CTE) + "SELECT * FROM current_roster"
PARSE_DURATIONS_SQL = f"""
SELECT DISTINCT result_id, time_text, {duration_us_sql('time_text')} AS time_us,
       regexp_full_match(time_text, '{DURATION_RE}') AS valid
FROM stage_results"""
STAGE_TIMES_SQL = _BASE + (
    "SELECT race_id, stage, bib, category, laps, status, last_name, first_name, time_us FROM stage_times")
STAGE_BENCHMARKS_SQL = _BASE + "SELECT * FROM stage_benchmarks"
LAP_ADJUSTED_TIMES_SQL = _BASE + (
    "SELECT race_id, stage, bib, category, laps, time_us, adjusted_us FROM lap_adjusted")
RESOLVE_BIBS_SQL = _BASE + "SELECT * FROM placings"
DROP_UNFILLED_PLACINGS_SQL = "SELECT * FROM raw_placings WHERE bib IS NOT NULL OR chip IS NOT NULL"
AWARD_PRIZES_SQL = _BASE + "SELECT * FROM awards"
AWARD_PRIZES_BY_TYPE_SQL = _BASE_BY_TYPE + "SELECT * FROM awards"
POINTS_TOTALS_SQL = _BASE + "SELECT * FROM points_totals"
STAGE_BONUSES_SQL = _BASE + "SELECT * FROM stage_bonuses"
RIDER_BONUSES_SQL = _BASE + "SELECT * FROM rider_bonuses"
STAGE_NET_TIMES_SQL = _BASE + "SELECT * FROM stage_net"
OVERALL_TIMES_SQL = _BASE + "SELECT * FROM overall_times"
OVERALL_NET_TIMES_SQL = _BASE + "SELECT * FROM overall_net"
ATTACH_TEAM_SQL = _BASE + "SELECT * FROM with_team"


def _gc(column: str) -> str:
    return _BASE + f"""
SELECT race_id, category,
       CAST(row_number() OVER (PARTITION BY race_id, category ORDER BY {column}, bib) AS INTEGER) AS position,
       bib, last_name, first_name, {column} AS time_us, {duration_text_sql(column)} AS time_text, stages_counted
FROM overall_net"""


GENERAL_CLASSIFICATION_SQL = _gc("net_us")
GENERAL_CLASSIFICATION_WITH_LAPS_SQL = _gc("net_laps_us")

GENERAL_CLASSIFICATION_GAPS_SQL = _BASE + f"""
, gc AS (
  SELECT race_id, category,
         CAST(row_number() OVER (PARTITION BY race_id, category ORDER BY net_us, bib) AS INTEGER) AS position,
         bib, net_us AS time_us, net_us - min(net_us) OVER (PARTITION BY race_id, category) AS gap_us
  FROM overall_net)
SELECT *, {duration_text_sql('gap_us')} AS gap_text FROM gc"""


def _points(base: str) -> str:
    return base + """
SELECT race_id, category, prize_type,
       CAST(row_number() OVER (PARTITION BY race_id, category, prize_type ORDER BY points DESC, bib) AS INTEGER) AS position,
       bib, first_name, last_name, points
FROM points_totals"""


POINTS_CLASSIFICATION_SQL = _points(_BASE)
POINTS_CLASSIFICATION_BY_TYPE_SQL = _points(_BASE_BY_TYPE)


def _best_n(column: str) -> str:
    return f"""
, counted AS (
  SELECT w.race_id, w.category, w.team, w.bib, w.{column} AS net_us,
         CAST(row_number() OVER (PARTITION BY w.race_id, w.category, w.team ORDER BY w.{column}, w.bib) AS INTEGER) AS rank_in_team,
         s.n
  FROM with_team w JOIN team_sizes s ON w.category = s.category WHERE w.team IS NOT NULL)
"""


BEST_N_RIDERS_SQL = _BASE + _best_n("net_us") + (
    "SELECT race_id, category, team, rank_in_team, bib, net_us FROM counted WHERE rank_in_team <= n")
TEAM_TOTALS_SQL = _BASE + _best_n("net_us") + """
SELECT race_id, category, team, CAST(sum(net_us) AS BIGINT) AS time_us, CAST(count(*) AS INTEGER) AS times_counted
FROM counted WHERE rank_in_team <= n GROUP BY race_id, category, team"""


def _rank_teams(totals: str) -> str:
    return f"""
, totals AS ({totals})
SELECT race_id, category,
       CAST(row_number() OVER (PARTITION BY race_id, category ORDER BY time_us, team) AS INTEGER) AS position,
       team, time_us, {duration_text_sql('time_us')} AS time_text, times_counted
FROM totals"""


def _team_overall(column: str) -> str:
    return _BASE + _best_n(column) + _rank_teams(
        "SELECT race_id, category, team, CAST(sum(net_us) AS BIGINT) AS time_us, "
        "CAST(count(*) AS INTEGER) AS times_counted FROM counted WHERE rank_in_team <= n "
        "GROUP BY race_id, category, team")


def _team_daily(column: str) -> str:
    return _BASE + f"""
, daily AS (
  SELECT d.race_id, d.category, r.team, d.{column} AS t, s.n,
         row_number() OVER (PARTITION BY d.race_id, d.category, r.team, d.stage ORDER BY d.{column}, d.bib) AS rk
  FROM stage_net d JOIN current_roster r ON d.race_id = r.race_id AND d.bib = r.bib
  JOIN team_sizes s ON d.category = s.category WHERE r.team IS NOT NULL)
""" + _rank_teams(
        "SELECT race_id, category, team, CAST(sum(t) AS BIGINT) AS time_us, CAST(count(*) AS INTEGER) AS times_counted "
        "FROM daily WHERE rk <= n GROUP BY race_id, category, team")


TEAM_CLASSIFICATION_OVERALL_SQL = _team_overall("net_us")
TEAM_CLASSIFICATION_OVERALL_WITH_LAPS_SQL = _team_overall("net_laps_us")
TEAM_CLASSIFICATION_DAILY_SQL = _team_daily("net_us")
TEAM_CLASSIFICATION_DAILY_WITH_LAPS_SQL = _team_daily("net_laps_us")

STAGE_POSITIONS_SQL = _BASE + f"""
SELECT race_id, stage, category,
       CAST(row_number() OVER (PARTITION BY race_id, stage, category ORDER BY net_us, bib) AS INTEGER) AS position,
       bib, last_name, first_name, net_us, {duration_text_sql('net_us')} AS time_text
FROM stage_net"""

STANDINGS_AFTER_EACH_STAGE_SQL = _BASE + """
, st AS (SELECT DISTINCT race_id, stage, stage_no FROM stages),
rows AS (SELECT n.race_id, n.bib, n.category, s.stage_no AS row_stage, n.net_us
         FROM stage_net n JOIN st s ON n.race_id = s.race_id AND n.stage = s.stage),
cum AS (
  SELECT r.race_id, s.stage_no, r.bib, CAST(sum(r.net_us) AS BIGINT) AS time_us,
         CAST(count(*) AS INTEGER) AS stages_counted, arg_min_null(r.category, r.row_stage) AS category
  FROM rows r JOIN st s ON r.race_id = s.race_id AND r.row_stage <= s.stage_no
  GROUP BY r.race_id, s.stage_no, r.bib)
SELECT race_id, stage_no, category,
       CAST(row_number() OVER (PARTITION BY race_id, stage_no, category ORDER BY time_us, bib) AS INTEGER) AS position,
       bib, time_us, stages_counted
FROM cum"""

FORMAT_DURATIONS_SQL = _BASE + f"SELECT race_id, bib, net_us, {duration_text_sql('net_us')} AS text FROM overall_net"

UNPARSEABLE_RESULT_TIMES_SQL = _with(CURRENT_RESULTS_CTE) + f"""
SELECT race_id, stage, bib, result_id, time_text FROM current_results
WHERE time_text IS NOT NULL AND NOT regexp_full_match(time_text, '{DURATION_RE}')"""

RESULT_STATUS_SUMMARY_SQL = _with(CURRENT_RESULTS_CTE) + f"""
SELECT race_id, stage, category, count(*) AS entries,
       CAST(sum(CASE WHEN status IS NULL OR status NOT IN ('DNF', 'DNS') THEN 1 ELSE 0 END) AS BIGINT) AS finishers,
       CAST(sum(CASE WHEN status = 'DNF' THEN 1 ELSE 0 END) AS BIGINT) AS dnf,
       CAST(sum(CASE WHEN status = 'DNS' THEN 1 ELSE 0 END) AS BIGINT) AS dns,
       CAST(sum(CASE WHEN time_text IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS missing_time,
       CAST(sum(CASE WHEN time_text IS NOT NULL AND NOT regexp_full_match(time_text, '{DURATION_RE}') THEN 1 ELSE 0 END) AS BIGINT) AS bad_time
FROM current_results GROUP BY race_id, stage, category"""

UNREGISTERED_RESULT_BIBS_SQL = _with(CURRENT_RESULTS_CTE, CURRENT_ROSTER_CTE) + """
SELECT c.race_id, c.bib, count(*) AS stages, arg_min_null(c.last_name, c.stage) AS last_name
FROM current_results c ANTI JOIN current_roster r ON c.race_id = r.race_id AND c.bib = r.bib
GROUP BY c.race_id, c.bib"""

DUPLICATE_CHIPS_SQL = _with(CURRENT_ROSTER_CTE) + """
SELECT race_id, chip, count(*) AS n_bibs, max(bib) AS chosen_bib FROM current_roster
WHERE chip IS NOT NULL GROUP BY race_id, chip HAVING count(*) >= 2"""

UNKNOWN_CHIP_PLACINGS_SQL = _with(CURRENT_ROSTER_CTE) + """
SELECT p.race_id, p.stage, p.category, p.prize_type, p.lap, p.place, p.chip, p.entered_at
FROM raw_placings p
WHERE p.bib IS NULL AND p.chip IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM current_roster r WHERE r.race_id = p.race_id AND r.chip = p.chip)"""

LATE_RESULT_ROWS_SQL = _with(CURRENT_RESULTS_CTE) + """
, d AS (SELECT DISTINCT * FROM stage_results),
st AS (SELECT DISTINCT race_id, stage, day FROM stages)
SELECT d.result_id, d.race_id, d.stage, d.bib, d.received_at,
       CAST(date_diff('day', s.day, CAST(d.received_at AS DATE)) AS INTEGER) AS delay_days,
       d.result_id NOT IN (SELECT result_id FROM current_results) AS superseded
FROM d JOIN st s ON d.race_id = s.race_id AND d.stage = s.stage
WHERE d.received_at >= CAST(s.day AS TIMESTAMP) + INTERVAL 1 DAY"""

DUPLICATE_RESULT_DELIVERIES_SQL = """
SELECT race_id, stage, bib, count(*) AS rows, count(DISTINCT result_id) AS deliveries,
       count(*) - count(DISTINCT result_id) AS repeats
FROM stage_results GROUP BY race_id, stage, bib HAVING count(*) > 1"""

UNRANKED_TEAM_CATEGORIES_SQL = _with(CURRENT_RESULTS_CTE) + """
SELECT race_id, category, count(DISTINCT bib) AS riders FROM current_results c
WHERE NOT EXISTS (SELECT 1 FROM team_sizes s WHERE s.category IS NOT DISTINCT FROM c.category)
GROUP BY race_id, category"""

TEAM_NAME_VARIANTS_SQL = _with(CURRENT_ROSTER_CTE) + r"""
, t AS (SELECT race_id, team, lower(trim(regexp_replace(team, '\s+', ' ', 'g'))) AS team_normal
        FROM current_roster WHERE team IS NOT NULL)
SELECT race_id, team_normal, count(DISTINCT team) AS variants, count(*) AS riders
FROM t GROUP BY race_id, team_normal HAVING count(DISTINCT team) >= 2"""

CATEGORY_MISMATCH_REPORT_SQL = _with(CURRENT_RESULTS_CTE, CURRENT_ROSTER_CTE) + """
, rc AS (SELECT race_id, bib, arg_min_null(category, stage) AS result_category FROM current_results GROUP BY race_id, bib)
SELECT r.race_id, r.bib, r.category AS roster_category, rc.result_category
FROM current_roster r JOIN rc ON r.race_id = rc.race_id AND r.bib = rc.bib
WHERE r.category IS DISTINCT FROM rc.result_category"""

READ_TABLE_SQL = "SELECT race_id, bib, team, rider_class FROM riders"

_GC_COLUMNS = ["race_id", "category", "position", "bib", "last_name", "first_name", "time_us", "time_text",
               "stages_counted"]
COLUMN_WIDTHS_SQL = "WITH gc AS (" + GENERAL_CLASSIFICATION_SQL + ")\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(greatest(coalesce(max(length(CAST({c} AS VARCHAR))), 0), {len(c)}) + 4 AS INTEGER) AS width FROM gc"
    for c in _GC_COLUMNS
)

PUBLISH_STANDINGS_REPORTS_SQL = "WITH gc AS (" + GENERAL_CLASSIFICATION_SQL + """)
SELECT CAST(race_id AS VARCHAR) || '_' || category AS title, race_id, category, position, bib, last_name, first_name, time_text
FROM gc"""

EXPORT_PRIZE_FORMS_SQL = """
SELECT race_id, stage || '_' || category AS title, lap, prize_type, place,
       CAST(NULL AS BIGINT) AS bib, CAST(NULL AS BIGINT) AS chip
FROM prize_schedule WHERE stage IS NOT NULL AND category IS NOT NULL"""

REPLACE_TABLE_SQL = "SELECT * FROM prize_schedule"

STAGE_POINTS_BY_TYPE_SQL = _BASE + """
, p AS (SELECT race_id, stage, category, prize_type, bib, any_value(first_name) AS first_name,
               any_value(last_name) AS last_name, CAST(sum(credit) AS BIGINT) AS points
        FROM awards GROUP BY race_id, stage, category, prize_type, bib)
SELECT race_id, stage, category, prize_type,
       CAST(row_number() OVER (PARTITION BY race_id, stage, category, prize_type ORDER BY points DESC, bib) AS INTEGER)
         AS position, bib, first_name, last_name, points
FROM p"""

TEAM_STAGE_POSITIONS_SQL = _BASE + f"""
, ranked AS (
  SELECT n.race_id, n.stage, n.category, r.team, n.net_us, s.n,
         row_number() OVER (PARTITION BY n.race_id, n.stage, n.category, r.team ORDER BY n.net_us, n.bib) AS rn
  FROM stage_net n JOIN current_roster r ON n.race_id = r.race_id AND n.bib = r.bib
  JOIN team_sizes s ON n.category = s.category WHERE r.team IS NOT NULL),
t AS (SELECT race_id, stage, category, team, CAST(sum(net_us) AS BIGINT) AS time_us,
             CAST(count(*) AS INTEGER) AS times_counted
      FROM ranked WHERE rn <= n GROUP BY race_id, stage, category, team)
SELECT race_id, stage, category,
       CAST(row_number() OVER (PARTITION BY race_id, stage, category ORDER BY time_us, team) AS INTEGER) AS position,
       team, time_us, {duration_text_sql('time_us')} AS time_text, times_counted
FROM t"""

UNCLAIMED_PRIZES_SQL = _BASE_BY_TYPE + """
, offered AS (SELECT DISTINCT race_id, stage, category, prize_type, lap, place FROM prize_schedule)
SELECT o.*, (SELECT count(*) FROM raw_placings p
             WHERE (p.bib IS NOT NULL OR p.chip IS NOT NULL) AND p.race_id = o.race_id AND p.stage = o.stage
               AND p.category = o.category AND p.prize_type = o.prize_type AND p.lap = o.lap AND p.place = o.place) AS entries
FROM offered o WHERE NOT EXISTS (
  SELECT 1 FROM awards a WHERE a.race_id = o.race_id AND a.stage = o.stage AND a.category = o.category
    AND a.prize_type = o.prize_type AND a.lap = o.lap AND a.place = o.place)"""

CORRECTION_IMPACT_SQL = f"""
WITH late AS ({LATE_RESULT_ROWS_SQL}),
on_time AS (SELECT * FROM stage_results WHERE result_id NOT IN (SELECT result_id FROM late)),
a AS ({GENERAL_CLASSIFICATION_SQL.replace("FROM stage_results", "FROM on_time")}),
b AS ({GENERAL_CLASSIFICATION_SQL})
SELECT coalesce(a.race_id, b.race_id) AS race_id, coalesce(a.bib, b.bib) AS bib, a.category AS first_category,
       a.position AS first_position, a.time_us AS first_time_us, b.category, b.position, b.time_us
FROM a FULL JOIN b ON a.race_id = b.race_id AND a.bib = b.bib
WHERE a.category IS DISTINCT FROM b.category OR a.position IS DISTINCT FROM b.position
   OR a.time_us IS DISTINCT FROM b.time_us"""

PUBLISH_POINTS_REPORTS_SQL = "WITH p AS (" + POINTS_CLASSIFICATION_SQL + """)
SELECT race_id || '_' || category || '_' || prize_type AS title, race_id, category, prize_type, position, bib,
       first_name, last_name, points FROM p"""

PUBLISH_TEAM_REPORTS_SQL = "WITH t AS (" + TEAM_CLASSIFICATION_OVERALL_SQL + """)
SELECT race_id || '_' || category AS title, race_id, category, position, team, time_text FROM t"""
