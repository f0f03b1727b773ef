"""Expected-result SQL (DuckDB dialect) of the audits and of the leaders after each stage."""

from peloton.plans.standings_sql import (
    AWARD_PRIZES_SQL, CURRENT_RESULTS_CTE, CURRENT_ROSTER_CTE, STANDINGS_AFTER_EACH_STAGE_SQL, duration_us_sql,
)

_CHANGES = ", ".join(
    f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END"
    for c in ["category", "place", "last_name", "first_name", "laps", "time_text", "status"]
)

CORRECTION_AUDIT_SQL = f"""
WITH sent AS (SELECT DISTINCT * FROM stage_results), origin AS (SELECT DISTINCT result_id, source FROM delivery_sources),
d AS (SELECT s.*, o.source, {duration_us_sql('time_text')} AS us FROM sent s LEFT JOIN origin o ON s.result_id = o.result_id),
pairs AS (
  SELECT result_id, race_id, stage, bib, received_at, source, lag(result_id) OVER w AS previous_result_id,
         lag(source) OVER w AS previous_source, list_filter([{_CHANGES}], lambda x: x IS NOT NULL) AS changes,
         us - lag(us) OVER w AS time_change_us, lead(result_id) OVER w IS NULL AS is_current
  FROM d WINDOW w AS (PARTITION BY race_id, stage, bib ORDER BY received_at, result_id))
SELECT * FROM pairs WHERE previous_result_id IS NOT NULL"""

PRINTED_PLACE_CONFLICTS_SQL = f"""
WITH {CURRENT_RESULTS_CTE.strip()},
f AS (SELECT race_id, stage, category, bib, place, laps, {duration_us_sql('time_text')} AS us FROM current_results
      WHERE place IS NOT NULL AND laps IS NOT NULL AND (status IS NULL OR status NOT IN ('DNF', 'DNS'))),
r AS (SELECT * FROM f WHERE us IS NOT NULL),
c AS (
  SELECT a.race_id, a.stage, a.category, a.bib, a.place,
         1 + count(*) FILTER (b.laps > a.laps OR (b.laps = a.laps AND b.us < a.us)) AS earned_place,
         count(*) FILTER (b.place < a.place AND (a.laps > b.laps OR (b.laps = a.laps AND a.us < b.us))) AS slower_ahead,
         count(*) FILTER (b.place > a.place AND (b.laps > a.laps OR (b.laps = a.laps AND b.us < a.us))) AS faster_behind
  FROM r a JOIN r b ON a.race_id = b.race_id AND a.stage = b.stage AND a.category = b.category
  GROUP BY ALL)
SELECT * FROM c WHERE slower_ahead > 0 OR faster_behind > 0"""

LEADERS_AFTER_EACH_STAGE_SQL = f"""
WITH awards AS ({AWARD_PRIZES_SQL}), standings AS ({STANDINGS_AFTER_EACH_STAGE_SQL}), {CURRENT_ROSTER_CTE.strip()},
st AS (SELECT DISTINCT race_id, stage, stage_no FROM stages),
scored AS (
  SELECT s.race_id, s.stage, s.stage_no, a.category, a.prize_type, a.bib, CAST(sum(a.credit) AS BIGINT) AS points
  FROM st s JOIN st e ON e.race_id = s.race_id AND e.stage_no <= s.stage_no
  JOIN awards a ON a.race_id = e.race_id AND a.stage = e.stage GROUP BY ALL),
leaders AS (
  SELECT s.race_id, s.stage, s.stage_no, t.category, 'time' AS kind, CAST(NULL AS VARCHAR) AS prize_type, t.bib, t.time_us,
         CAST(NULL AS BIGINT) AS points
  FROM st s JOIN standings t ON t.race_id = s.race_id AND t.stage_no = s.stage_no AND t.position = 1
  UNION ALL
  SELECT race_id, stage, stage_no, category, 'points', prize_type, bib, NULL, points FROM scored
  QUALIFY row_number() OVER (PARTITION BY race_id, stage, category, prize_type ORDER BY points DESC, bib) = 1)
SELECT l.race_id, l.stage, l.stage_no, l.category, l.kind, l.prize_type, l.bib, r.first_name, r.last_name, l.time_us, l.points,
       CAST(count(*) OVER (PARTITION BY l.race_id, l.category, l.kind, l.prize_type, l.bib ORDER BY l.stage_no
                           RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS stages_led
FROM leaders l LEFT JOIN current_roster r ON r.race_id = l.race_id AND r.bib = l.bib"""
