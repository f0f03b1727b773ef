"""Expected-result SQL (DuckDB dialect) stating what the sheet readers return.

Views are named after the race tables (cells, races, stages, category_aliases).
"""

from peloton.plans.standings_sql import CURRENT_RESULTS_CTE, CURRENT_ROSTER_CTE, _awards_cte, duration_text_sql, duration_us_sql

_RESULT_BOOK = """
book AS (SELECT c.*, s.race_id, s.stage FROM cells c
         JOIN (SELECT DISTINCT ON (results_file) results_file, race_id, stage FROM stages) s ON c.file = s.results_file)"""

_MARKERS = """
result_labels AS (SELECT DISTINCT label, category FROM category_aliases WHERE kind = 'results'),
markers AS (
  SELECT b.file, b.sheet, b.row, b.col, b.value, 'category' AS marker, a.category
  FROM book b JOIN result_labels a ON b.value = a.label WHERE b.col IN (1, 2)
  UNION ALL
  SELECT file, sheet, row, col, value, 'status', CAST(NULL AS VARCHAR)
  FROM book WHERE col IN (1, 2) AND value IN ('DNF', 'DNS'))"""

_PROMOTED = """
hrow AS (SELECT file, sheet, min(row) AS hrow FROM book WHERE col = 1 AND value = 'Pos.' AND row <= 10 GROUP BY file, sheet),
hcols AS (
  SELECT b.file, b.sheet, h.hrow,
         min(CASE WHEN value = 'Pos.' THEN col END) AS c_pos, min(CASE WHEN value = 'Nr.' THEN col END) AS c_nr,
         min(CASE WHEN value = 'Name' THEN col END) AS c_name, min(CASE WHEN value = 'Vorname' THEN col END) AS c_vorname,
         min(CASE WHEN value = 'Anz.Rd.' THEN col END) AS c_anz, min(CASE WHEN value = 'Gesamtzeit' THEN col END) AS c_zeit
  FROM book b JOIN hrow h ON b.file = h.file AND b.sheet = h.sheet AND b.row = h.hrow
  GROUP BY b.file, b.sheet, h.hrow),
promoted AS (
  SELECT b.file, b.sheet, b.row,
         max(CASE WHEN col = c_pos THEN value END) AS pos, max(CASE WHEN col = c_nr THEN value END) AS nr,
         max(CASE WHEN col = c_name THEN value END) AS name, max(CASE WHEN col = c_vorname THEN value END) AS vorname,
         max(CASE WHEN col = c_anz THEN value END) AS anz_rd, max(CASE WHEN col = c_zeit THEN value END) AS gesamtzeit
  FROM book b JOIN hcols h ON b.file = h.file AND b.sheet = h.sheet WHERE b.row > h.hrow
  GROUP BY b.file, b.sheet, b.row)"""

# A row's category is the latest category marker at or above it; its status the
# latest status marker strictly below that category marker and at or above the row.
_LABELS = """
labels AS (
  SELECT p.file, p.sheet, p.row,
         (SELECT arg_max(m.category, m.row * 10 + m.col) FROM markers m
           WHERE m.file = p.file AND m.sheet = p.sheet AND m.marker = 'category' AND m.row <= p.row) AS category,
         (SELECT arg_max(s.value, s.row * 10 + s.col) FROM markers s
           WHERE s.file = p.file AND s.sheet = p.sheet AND s.marker = 'status' AND s.row <= p.row
             AND s.row > (SELECT max(c.row) FROM markers c WHERE c.file = p.file AND c.sheet = p.sheet
                           AND c.marker = 'category' AND c.row <= p.row)) AS status
  FROM promoted p)"""

_KEPT = """
kept AS (SELECT l.file, l.sheet, l.row, CAST(p.nr AS BIGINT) AS bib FROM labels l
         JOIN promoted p ON l.file = p.file AND l.sheet = p.sheet AND l.row = p.row
         WHERE l.category IS NOT NULL AND regexp_full_match(p.nr, '[0-9]{1,3}'))"""

_PARSED = """
parsed AS (
  SELECT k.file, k.sheet, k.row, w.race_id, w.stage, l.category,
         CASE WHEN regexp_full_match(p.pos, '[0-9]+') THEN TRY_CAST(p.pos AS INTEGER) END AS place,
         k.bib, p.name AS last_name, p.vorname AS first_name,
         CASE WHEN regexp_full_match(p.anz_rd, '[0-9]+') THEN TRY_CAST(p.anz_rd AS INTEGER) END AS laps,
         p.gesamtzeit AS time_text, l.status
  FROM kept k JOIN promoted p USING (file, sheet, row) JOIN labels l USING (file, sheet, row)
  JOIN (SELECT DISTINCT file, sheet, race_id, stage FROM book) w USING (file, sheet))"""

FIND_SHEET_MARKERS_SQL = "WITH " + ",".join([_RESULT_BOOK, _MARKERS]) + "\nSELECT * FROM markers"
PROMOTE_HEADER_SQL = "WITH " + ",".join([_RESULT_BOOK, _PROMOTED]) + "\nSELECT * FROM promoted"
LABEL_SECTIONS_SQL = "WITH " + ",".join([_RESULT_BOOK, _MARKERS, _PROMOTED, _LABELS]) + "\nSELECT * FROM labels"
KEEP_RESULT_ROWS_SQL = "WITH " + ",".join([_RESULT_BOOK, _MARKERS, _PROMOTED, _LABELS, _KEPT]) + "\nSELECT * FROM kept"
PARSE_STAGE_RESULTS_SQL = (
    "WITH " + ",".join([_RESULT_BOOK, _MARKERS, _PROMOTED, _LABELS, _KEPT, _PARSED]) + "\nSELECT * FROM parsed"
)

UNION_RESULT_SOURCES_SQL = "WITH " + ",".join(
    [CURRENT_RESULTS_CTE, _RESULT_BOOK, _MARKERS, _PROMOTED, _LABELS, _KEPT, _PARSED]
) + """
SELECT 'export' AS origin, result_id, race_id, stage, category, place, bib, last_name, first_name, laps,
       time_text, status, received_at FROM current_results
UNION ALL
SELECT 'sheets', NULL, race_id, stage, category, place, bib, last_name, first_name, laps, time_text, status, NULL
FROM parsed"""

_PRIZE_BOOK = """
pbook AS (SELECT c.*, r.race_id FROM cells c
          JOIN (SELECT DISTINCT ON (prize_file) prize_file, race_id FROM races) r ON c.file = r.prize_file),
anchors AS (SELECT DISTINCT b.file, b.sheet, b.race_id, b.value AS stage, b.row AS arow, b.col AS acol
            FROM pbook b JOIN stages s ON b.race_id = s.race_id AND b.value = s.stage WHERE b.row <= 5),
run_cells AS (
  SELECT a.file, a.sheet, a.stage, a.arow, b.col,
         row_number() OVER (PARTITION BY a.file, a.sheet, a.stage, a.acol ORDER BY b.col) AS rn, a.acol
  FROM anchors a JOIN pbook b ON a.file = b.file AND a.sheet = b.sheet AND b.row = a.arow + 1 AND b.col > a.acol),
runs AS (
  SELECT r.file, r.sheet, r.stage, r.col,
         max(CASE WHEN b.row = r.arow + 1 THEN b.value END) AS prize_type,
         max(CASE WHEN b.row = r.arow + 2 THEN b.value END) AS unit,
         max(CASE WHEN b.row = r.arow + 3 THEN b.value END) AS credit_text
  FROM run_cells r LEFT JOIN pbook b ON b.file = r.file AND b.sheet = r.sheet AND b.col = r.col
       AND b.row BETWEEN r.arow + 1 AND r.arow + 3
  WHERE r.col - r.acol = r.rn
  GROUP BY r.file, r.sheet, r.stage, r.col),
credits AS (
  SELECT file, sheet, stage, col, CAST(generate_subscripts(d, 1) AS INTEGER) AS place,
         TRY_CAST(unnest(d) AS BIGINT) AS credit
  FROM (SELECT *, regexp_extract_all(credit_text, '([0-9]+)', 1) AS d FROM runs)),
laps AS (
  SELECT a.file, a.sheet, a.stage, b.row, CAST(b.value AS INTEGER) AS lap
  FROM anchors a JOIN pbook b ON a.file = b.file AND a.sheet = b.sheet AND b.col = a.acol AND b.row >= a.arow + 4
  WHERE regexp_full_match(b.value, '[0-9]+')),
marks AS (
  SELECT l.file, l.sheet, l.stage, l.lap, b.col, r.prize_type, r.unit, r.credit_text
  FROM laps l JOIN pbook b ON b.file = l.file AND b.sheet = l.sheet AND b.row = l.row AND starts_with(b.value, 'x')
  JOIN runs r ON r.file = l.file AND r.sheet = l.sheet AND r.stage = l.stage AND r.col = b.col),
prize_labels AS (SELECT DISTINCT label, category FROM category_aliases WHERE kind = 'prizes'),
sheet_labels AS (
  SELECT s.file, s.sheet, s.race_id, a1.value AS label, pl.category
  FROM (SELECT DISTINCT file, sheet, race_id FROM pbook) s
  LEFT JOIN pbook a1 ON a1.file = s.file AND a1.sheet = s.sheet AND a1.row = 1 AND a1.col = 1
  LEFT JOIN prize_labels pl ON pl.label = a1.value)"""

HEADER_RUNS_SQL = "WITH " + _PRIZE_BOOK + "\nSELECT * FROM runs"
EXPAND_CREDITS_SQL = "WITH " + _PRIZE_BOOK + "\nSELECT * FROM credits"
UNPIVOT_MARKS_SQL = "WITH " + _PRIZE_BOOK + "\nSELECT * FROM marks"
RECODE_PRIZE_SHEETS_SQL = "WITH " + _PRIZE_BOOK + "\nSELECT file, sheet, label, category FROM sheet_labels"
PARSE_PRIZE_SCHEDULE_SQL = "WITH " + _PRIZE_BOOK + """
SELECT s.race_id, m.stage, s.category, m.prize_type, m.lap, c.place, c.credit, m.unit
FROM marks m JOIN credits c ON c.file = m.file AND c.sheet = m.sheet AND c.stage = m.stage AND c.col = m.col
JOIN sheet_labels s ON s.file = m.file AND s.sheet = m.sheet"""

_FORM_BOOK = """
fbook AS (SELECT c.*, r.race_id FROM cells c
          JOIN (SELECT DISTINCT ON (form_file) form_file, race_id FROM races) r ON c.file = r.form_file),
titles AS (
  SELECT s.file, s.sheet, a1.value AS title,
         coalesce(len(string_split(a1.value, '_')) = 2, false) AS valid
  FROM (SELECT DISTINCT file, sheet FROM fbook) s
  LEFT JOIN fbook a1 ON a1.file = s.file AND a1.sheet = s.sheet AND a1.row = 1 AND a1.col = 1),
split_titles AS (
  SELECT file, sheet, title, valid,
         CASE WHEN valid THEN string_split(title, '_')[1] END AS stage,
         CASE WHEN valid THEN string_split(title, '_')[2] END AS category
  FROM titles),
fh AS (
  SELECT file, sheet,
         min(CASE WHEN value = 'rundenanzahl' THEN col END) AS c_lap, min(CASE WHEN value = 'wertungstyp' THEN col END) AS c_type,
         min(CASE WHEN value = 'position' THEN col END) AS c_place, min(CASE WHEN value = 'startnummer' THEN col END) AS c_bib,
         min(CASE WHEN value = 'transpondernummer' THEN col END) AS c_chip
  FROM fbook WHERE row = 3 GROUP BY file, sheet),
frows AS (
  SELECT b.file, b.sheet, b.row, any_value(b.race_id) AS race_id,
         max(CASE WHEN col = c_lap THEN value END) AS lap, max(CASE WHEN col = c_type THEN value END) AS prize_type,
         max(CASE WHEN col = c_place THEN value END) AS place, max(CASE WHEN col = c_bib THEN value END) AS bib,
         max(CASE WHEN col = c_chip THEN value END) AS chip
  FROM fbook b JOIN fh h ON b.file = h.file AND b.sheet = h.sheet WHERE b.row > 3 GROUP BY b.file, b.sheet, b.row)"""

SPLIT_FORM_TITLES_SQL = "WITH " + _FORM_BOOK + "\nSELECT * FROM split_titles"
PARSE_PRIZE_FORMS_SQL = "WITH " + _FORM_BOOK + """
SELECT r.file, r.sheet, r.row, r.race_id, t.stage, t.category, r.prize_type, TRY_CAST(r.lap AS INTEGER) AS lap,
       TRY_CAST(r.place AS INTEGER) AS place, TRY_CAST(r.bib AS BIGINT) AS bib, TRY_CAST(r.chip AS BIGINT) AS chip
FROM frows r JOIN split_titles t ON r.file = t.file AND r.sheet = t.sheet
WHERE t.valid AND (TRY_CAST(r.bib AS BIGINT) IS NOT NULL OR TRY_CAST(r.chip AS BIGINT) IS NOT NULL)"""

PRIZE_FORM_SHEETS_SQL = f"""
WITH prizes AS (
  SELECT race_id, stage, category, prize_type, lap, place FROM prize_schedule
  UNION ALL SELECT race_id, stage, category, prize_type, lap, place FROM ({PARSE_PRIZE_SCHEDULE_SQL})),
lines AS (
  SELECT *, 3 + row_number() OVER (PARTITION BY race_id, stage, category
                                   ORDER BY lap NULLS FIRST, prize_type NULLS FIRST, place NULLS FIRST) AS row
  FROM prizes WHERE stage IS NOT NULL AND category IS NOT NULL),
forms AS (SELECT DISTINCT race_id, stage, category FROM lines),
header(col, value) AS (VALUES (1, 'rundenanzahl'), (2, 'wertungstyp'), (3, 'position'), (4, 'startnummer'), (5, 'transpondernummer')),
form_cells AS (
  SELECT *, 1 AS row, 1 AS col, stage || '_' || category AS value, 'text' AS kind FROM forms
  UNION ALL SELECT f.*, 3, h.col, h.value, 'text' FROM forms f, header h
  UNION ALL SELECT race_id, stage, category, row, 1, CAST(lap AS VARCHAR), 'number' FROM lines
  UNION ALL SELECT race_id, stage, category, row, 2, prize_type, 'text' FROM lines
  UNION ALL SELECT race_id, stage, category, row, 3, CAST(place AS VARCHAR), 'number' FROM lines
  UNION ALL SELECT race_id, stage, category, row, h.col, NULL, 'blank' FROM lines, header h WHERE h.col > 3)
SELECT race_id, stage, category, CAST(row AS INTEGER) AS row, CAST(col AS INTEGER) AS col, value,
       CASE WHEN value IS NULL THEN 'blank' ELSE kind END AS kind
FROM form_cells"""

# The names of the typed tables stand for what the workbooks hold.
WORKBOOK_STANDINGS_SQL = f"""
WITH {CURRENT_ROSTER_CTE},
prize_schedule AS ({PARSE_PRIZE_SCHEDULE_SQL}),
raw_placings AS ({PARSE_PRIZE_FORMS_SQL}),
{_awards_cte(False)},
timed AS (
  SELECT *, CASE WHEN time_text IS NULL THEN 32400000000 ELSE {duration_us_sql('time_text')} END AS us
  FROM ({PARSE_STAGE_RESULTS_SQL})),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY race_id, bib ORDER BY stage, file, sheet, row) AS nth FROM timed WHERE us IS NOT NULL),
totals AS (
  SELECT race_id, bib, CAST(sum(us) AS BIGINT) AS us, CAST(count(*) AS INTEGER) AS stages_counted FROM placed GROUP BY race_id, bib),
bonuses AS (SELECT race_id, bib, CAST(sum(credit) AS BIGINT) * 1000000 AS us FROM awards WHERE prize_type = 'Zeit' GROUP BY race_id, bib),
net AS (
  SELECT p.race_id, p.category, p.bib, p.last_name, p.first_name, t.us - coalesce(b.us, 0) AS time_us, t.stages_counted
  FROM placed p JOIN totals t ON p.race_id = t.race_id AND p.bib = t.bib
  LEFT JOIN bonuses b ON p.race_id = b.race_id AND p.bib = b.bib WHERE p.nth = 1)
SELECT race_id, category, CAST(row_number() OVER (PARTITION BY race_id, category ORDER BY time_us, bib) AS INTEGER) AS position,
       bib, last_name, first_name, time_us, {duration_text_sql('time_us')} AS time_text, stages_counted
FROM net"""
