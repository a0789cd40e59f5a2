"""Reference SQL for the report jobs.

Each constant states, in plain SQL over the stored tables (registered as views
under their table names), what one job returns with its standard settings.
The tests run them in DuckDB and compare with the Spark jobs, so the two are
written independently.  Percentages use integer half-up rounding, as the jobs
promise: (2*n*100*10^k + d) // (2*d).
"""

OBSERVATION_KPIS = """
SELECT count(*)::BIGINT AS total,
       count_if(status = 'Open')::BIGINT AS open,
       count_if(status = 'Closed')::BIGINT AS closed,
       count_if(status = 'Closed' AND CAST("timestamp" AS DATE) <= due_date)::BIGINT AS ontime,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE
         ((2 * count_if(status = 'Closed') * 10000 + count(*)) // (2 * count(*))) / 100.0 END::DOUBLE
         AS total_closure_rate,
       CASE WHEN count_if(status = 'Closed') = 0 THEN 0.0 ELSE
         ((2 * count_if(status = 'Closed' AND CAST("timestamp" AS DATE) <= due_date) * 10000
           + count_if(status = 'Closed')) // (2 * count_if(status = 'Closed'))) / 100.0 END::DOUBLE
         AS ontime_closure_rate
FROM observations
"""

OBSERVATION_SUMMARY = """
SELECT count(*)::BIGINT AS total,
       count_if(status = 'Open')::BIGINT AS open,
       count_if(status = 'Closed')::BIGINT AS closed,
       count_if(observation_type = 'Unsafe Act')::BIGINT AS unsafe_acts,
       count_if(observation_type = 'Unsafe Condition')::BIGINT AS unsafe_conditions,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE
         ((2 * count_if(status = 'Closed') * 10000 + count(*)) // (2 * count(*))) / 100.0 END::DOUBLE
         AS closure_rate
FROM observations
"""

OBSERVATION_KPIS_BY_MONTH = """
WITH m AS (
  SELECT CAST(date_trunc('month', "timestamp") AS DATE) AS month,
         count(*) AS total, count_if(status = 'Open') AS open,
         count_if(status = 'Closed') AS closed,
         count_if(status = 'Closed' AND CAST("timestamp" AS DATE) <= due_date) AS ontime
  FROM observations GROUP BY 1)
SELECT month, total::BIGINT AS total, open::BIGINT AS open, closed::BIGINT AS closed,
       ontime::BIGINT AS ontime,
       CASE WHEN total = 0 THEN 0.0 ELSE ((2 * closed * 10000 + total) // (2 * total)) / 100.0
       END::DOUBLE AS closure_rate,
       CASE WHEN closed = 0 THEN 0.0 ELSE ((2 * ontime * 10000 + closed) // (2 * closed)) / 100.0
       END::DOUBLE AS ontime_rate
FROM m
"""


def _count_by(col: str) -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, {col} ASC NULLS FIRST) AS INTEGER) AS rank,
       {col}, count(*)::BIGINT AS count
FROM observations GROUP BY {col}
"""


COUNT_BY_CATEGORY = _count_by("category")
COUNT_BY_LOCATION = _count_by("location")
COUNT_BY_REPORTER = _count_by("generated_by")
COUNT_BY_TYPE = _count_by("observation_type")

TOP_REPORTERS = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, generated_by ASC NULLS FIRST) AS INTEGER)
           AS rank, generated_by, count(*)::BIGINT AS count
  FROM observations GROUP BY generated_by) WHERE rank <= 5
"""

LOCATION_STATUS = """
SELECT location, count_if(status = 'Open')::BIGINT AS open, count_if(status = 'Closed')::BIGINT AS closed
FROM observations GROUP BY location
"""

STATUS_SHARE = """
WITH c AS (SELECT count_if(status = 'Open') AS o, count_if(status = 'Closed') AS c FROM observations)
SELECT 'Open' AS status, o::BIGINT AS count,
       CASE WHEN o + c = 0 THEN 0.0 ELSE ((2 * o * 1000 + (o + c)) // (2 * (o + c))) / 10.0 END::DOUBLE
         AS share FROM c
UNION ALL
SELECT 'Closed', c::BIGINT,
       CASE WHEN o + c = 0 THEN 0.0 ELSE ((2 * c * 1000 + (o + c)) // (2 * (o + c))) / 10.0 END::DOUBLE
FROM c
"""

FILTER_OPTIONS = """
SELECT DISTINCT facet, value FROM (
  SELECT 'location' AS facet, location AS value FROM observations
  UNION ALL SELECT 'category', category FROM observations
  UNION ALL SELECT 'assign_to', assign_to FROM observations
  UNION ALL SELECT 'description', description FROM observations)
WHERE value IS NOT NULL AND value <> ''
"""

FILTER_OBSERVATIONS = """
SELECT * FROM observations
WHERE location = 'Assembly Hall 1' AND status = 'Closed'
  AND "timestamp" >= TIMESTAMP '2024-01-01 00:00:00' AND "timestamp" < TIMESTAMP '2024-07-01 00:00:00'
"""

OBSERVATIONS_BY_ID = """
SELECT * FROM observations WHERE id IN (SELECT observation_id FROM observation_changes)
"""

OBSERVATION_REPORT_ROWS = """
SELECT id, "timestamp", category, observation_type, location, description,
       CASE WHEN corrective_actions IS NULL OR corrective_actions = ''
            THEN 'No corrective action specified' ELSE corrective_actions END AS corrective_actions,
       CASE WHEN initial_image_data_url IS NULL OR initial_image_data_url = ''
            THEN 'No photo' ELSE initial_image_data_url END AS before_photo,
       CASE WHEN corrective_photo_data_url IS NULL OR corrective_photo_data_url = ''
            THEN 'No photo' ELSE corrective_photo_data_url END AS after_photo,
       coalesce(assign_to, '') AS assign_to, coalesce(generated_by, '') AS generated_by, status
FROM observations
"""

REPORT_PAGE_STARTS = """
SELECT (place - 1) // 50 + 1 AS page, timestamp, id
FROM (SELECT timestamp, id, row_number() OVER (ORDER BY timestamp DESC NULLS LAST, id DESC NULLS LAST) AS place
      FROM observations)
WHERE (place - 1) % 50 = 0
"""

PAGE_OBSERVATIONS = """
WITH r AS (
  SELECT row_number() OVER (ORDER BY "timestamp" DESC, id DESC)::BIGINT AS rank, id, "timestamp",
         category, observation_type, location, status, generated_by
  FROM observations),
t AS (SELECT count(*) AS total FROM observations)
SELECT r.*, t.total::BIGINT AS total, 3 AS page, CAST(ceil(t.total / 50.0) AS BIGINT) AS total_pages
FROM r, t WHERE rank BETWEEN 101 AND 150
"""

OBSERVATION_REPORT_PAGE = """
WITH f AS (
  SELECT * FROM observations
  WHERE category = 'mechanical' AND status = 'Open'
    AND "timestamp" >= TIMESTAMP '2024-01-01 00:00:00' AND "timestamp" < TIMESTAMP '2024-04-01 00:00:00'),
r AS (SELECT CAST(row_number() OVER (ORDER BY "timestamp" DESC, id DESC) AS INTEGER) AS rank, * FROM f),
t AS (SELECT count(*) AS total FROM f)
SELECT rank, id, "timestamp", category, observation_type, location, description, assign_to, status,
       generated_by,
       (SELECT count(*) FROM comments c WHERE c.observation_id = r.id)::BIGINT AS comment_count,
       t.total::BIGINT AS total, 1 AS page,
       CAST(ceil(t.total / 16.0) AS INTEGER) AS total_pages
FROM r, t WHERE rank <= 16
"""

COMMENT_COUNTS = """
SELECT o.id, count(c.observation_id)::BIGINT AS comment_count
FROM observations o LEFT JOIN comments c ON c.observation_id = o.id GROUP BY o.id
"""

COMMENT_THREADS = """
SELECT c.observation_id,
       CAST(row_number() OVER (PARTITION BY c.observation_id
            ORDER BY c.created_at, c."user" ASC NULLS FIRST, c.comment_text ASC NULLS FIRST) AS INTEGER)
         AS position,
       c."user", c.comment_text, c.created_at
FROM comments c WHERE c.observation_id IN (SELECT id FROM observations)
"""

# ---------------------------------------------------------------- hazard-report compliance

_SOR_DAYS = """
days AS (SELECT CAST(d AS DATE) AS date FROM range(DATE '2024-03-04', DATE '2024-03-10', INTERVAL 1 DAY) t(d)),
cnt AS (SELECT generated_by, CAST("timestamp" AS DATE) AS date, count(*) AS n FROM observations
        GROUP BY 1, 2),
grid AS (
  SELECT u.id AS user_id, u.username, d.date, coalesce(c.n, 0) AS count
  FROM users u CROSS JOIN days d
  LEFT JOIN cnt c ON c.generated_by = u.username AND c.date = d.date)
"""

SOR_COMPLIANCE_GRID = "WITH " + _SOR_DAYS + """
SELECT user_id, username, date, count::BIGINT AS count, count >= 3 AS hit FROM grid
"""

SOR_USER_COMPLIANCE = "WITH " + _SOR_DAYS + """
SELECT user_id, username, count_if(count >= 3)::INTEGER AS hits,
       ((200 * count_if(count >= 3) + 6) // 12)::INTEGER AS percent
FROM grid GROUP BY user_id, username
"""

SOR_LEADERSHIP_COMPLIANCE = "WITH " + _SOR_DAYS + """,
per AS (SELECT user_id, count_if(count >= 3) AS hits FROM grid GROUP BY user_id)
SELECT (SELECT count(*) FROM users)::BIGINT AS users, coalesce(sum(hits), 0)::BIGINT AS hits,
       CASE WHEN (SELECT count(*) FROM users) = 0 THEN 0 ELSE
         ((200 * coalesce(sum(hits), 0) + 6 * (SELECT count(*) FROM users))
          // (12 * (SELECT count(*) FROM users))) END::INTEGER AS percent,
       CASE WHEN (SELECT count(*) FROM users) = 0 THEN 0 ELSE
         ((200 * coalesce(sum(hits), 0) + 6 * (SELECT count(*) FROM users))
          // (12 * (SELECT count(*) FROM users))) END >= 80 AS met
FROM per
"""

SOR_WEEKLY_COMPLIANCE = "WITH " + _SOR_DAYS + """
SELECT CAST(row_number() OVER (ORDER BY username, user_id) AS INTEGER) AS row_number, user_id, username,
       sum(CASE WHEN date = DATE '2024-03-04' THEN count END)::BIGINT AS mon,
       sum(CASE WHEN date = DATE '2024-03-05' THEN count END)::BIGINT AS tue,
       sum(CASE WHEN date = DATE '2024-03-06' THEN count END)::BIGINT AS wed,
       sum(CASE WHEN date = DATE '2024-03-07' THEN count END)::BIGINT AS thu,
       sum(CASE WHEN date = DATE '2024-03-08' THEN count END)::BIGINT AS fri,
       sum(CASE WHEN date = DATE '2024-03-09' THEN count END)::BIGINT AS sat,
       count_if(count >= 3)::INTEGER AS hits,
       ((200 * count_if(count >= 3) + 6) // 12)::INTEGER AS percent
FROM grid GROUP BY user_id, username
"""

_HISTORY = """
weeks AS (SELECT CAST(w AS DATE) AS week_start
          FROM range(DATE '2023-01-02', DATE '2024-12-24', INTERVAL 7 DAY) t(w)),
cnt AS (SELECT generated_by, CAST("timestamp" AS DATE) AS date, count(*) AS n FROM observations
        GROUP BY 1, 2),
wh AS (SELECT generated_by, CAST(date_trunc('week', date) AS DATE) AS week_start, count(*) AS hits
       FROM cnt WHERE n >= 3 AND dayofweek(date) <> 0 GROUP BY 1, 2)
"""

SOR_COMPLIANCE_HISTORY = "WITH " + _HISTORY + """
SELECT w.week_start, u.id AS user_id, u.username, coalesce(wh.hits, 0)::INTEGER AS hits,
       ((200 * coalesce(wh.hits, 0) + 6) // 12)::INTEGER AS percent
FROM users u CROSS JOIN weeks w
LEFT JOIN wh ON wh.generated_by = u.username AND wh.week_start = w.week_start
"""

SOR_LEADERSHIP_BY_WEEK = "WITH " + _HISTORY + """,
n AS (SELECT count(*) AS users FROM users),
h AS (SELECT wh.week_start, sum(wh.hits) AS hits FROM wh JOIN users u ON u.username = wh.generated_by
      GROUP BY 1)
SELECT w.week_start, n.users::BIGINT AS users, coalesce(h.hits, 0)::BIGINT AS hits,
       CASE WHEN n.users = 0 THEN 0 ELSE (200 * coalesce(h.hits, 0) + 6 * n.users) // (12 * n.users)
       END::INTEGER AS percent,
       CASE WHEN n.users = 0 THEN 0 ELSE (200 * coalesce(h.hits, 0) + 6 * n.users) // (12 * n.users)
       END >= 80 AS met
FROM weeks w CROSS JOIN n LEFT JOIN h ON h.week_start = w.week_start
"""

# ---------------------------------------------------------------- checklist dashboard

_SCOPE = """
scoped AS (SELECT * FROM bbs_checklists
           WHERE date_of_observation >= TIMESTAMP '2024-03-30 00:00:00'
             AND date_of_observation < TIMESTAMP '2024-06-29 00:00:00'),
facts AS (SELECT a.answer_seq, a.checklist_id, a.item_id, a.value, s.observer, s.department_id,
                 s.employee_id, s.date_of_observation
          FROM bbs_checklist_answers a JOIN scoped s ON s.id = a.checklist_id)
"""

SCOPE_CHECKLISTS = "WITH " + _SCOPE + "SELECT * FROM scoped"
ANSWER_FACTS = "WITH " + _SCOPE + "SELECT * FROM facts"

BBS_KPIS = "WITH " + _SCOPE + """,
c AS (SELECT count_if(value = 'safe') AS safe, count_if(value = 'unsafe') AS unsafe FROM facts)
SELECT (SELECT count(*) FROM scoped)::BIGINT AS total_reports, safe::BIGINT AS safe,
       unsafe::BIGINT AS unsafe,
       CASE WHEN safe + unsafe = 0 THEN 0.0 ELSE
         ((2 * safe * 1000 + safe + unsafe) // (2 * (safe + unsafe))) / 10.0 END::DOUBLE AS safe_pct,
       CASE WHEN safe + unsafe = 0 THEN 0.0 ELSE
         ((2 * unsafe * 1000 + safe + unsafe) // (2 * (safe + unsafe))) / 10.0 END::DOUBLE AS unsafe_pct
FROM c
"""

BBS_KPIS_BY_DEPARTMENT = "WITH " + _SCOPE + """,
r AS (SELECT department_id, count(*) AS total_reports FROM scoped GROUP BY 1),
c AS (SELECT department_id, count_if(value = 'safe') AS safe, count_if(value = 'unsafe') AS unsafe
      FROM facts GROUP BY 1),
j AS (SELECT r.department_id, d.name AS department, r.total_reports,
             coalesce(c.safe, 0) AS safe, coalesce(c.unsafe, 0) AS unsafe
      FROM r LEFT JOIN c USING (department_id) LEFT JOIN departments d ON d.id = r.department_id)
SELECT department_id, department, total_reports::BIGINT AS total_reports, safe::BIGINT AS safe,
       unsafe::BIGINT AS unsafe,
       CASE WHEN safe + unsafe = 0 THEN 0.0 ELSE
         ((2 * safe * 1000 + safe + unsafe) // (2 * (safe + unsafe))) / 10.0 END::DOUBLE AS safe_pct,
       CASE WHEN safe + unsafe = 0 THEN 0.0 ELSE
         ((2 * unsafe * 1000 + safe + unsafe) // (2 * (safe + unsafe))) / 10.0 END::DOUBLE AS unsafe_pct
FROM j
"""

OBSERVER_ACTIVITY = """
SELECT count(*)::BIGINT AS reports, count(DISTINCT observer)::BIGINT AS unique_observers,
       CASE WHEN count(DISTINCT observer) = 0 THEN 0.0 ELSE
         ((2 * count(*) * 100 + count(DISTINCT observer)) // (2 * count(DISTINCT observer))) / 100.0
       END::DOUBLE AS avg_per_user
FROM bbs_checklists
"""

DAILY_SUBMISSIONS = "WITH " + _SCOPE + """
SELECT observer, CAST(date_of_observation AS DATE) AS date, count(*)::BIGINT AS count
FROM scoped GROUP BY 1, 2
"""

TOP_UNSAFE_ITEMS = "WITH " + _SCOPE + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, f.item_id) AS INTEGER) AS rank,
         f.item_id, i.label, count(*)::BIGINT AS count
  FROM facts f JOIN bbs_observation_items i ON i.id = f.item_id
  WHERE f.value = 'unsafe' GROUP BY f.item_id, i.label) WHERE rank <= 5
"""

TOP_UNSAFE_EMPLOYEES = "WITH " + _SCOPE + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, f.employee_id) AS INTEGER) AS rank,
         f.employee_id, e.name, count(*)::BIGINT AS count
  FROM facts f JOIN employees e ON e.id = f.employee_id
  WHERE f.value = 'unsafe' GROUP BY f.employee_id, e.name) WHERE rank <= 5
"""

TOP_SAFE_RATE_EMPLOYEES = "WITH " + _SCOPE + """,
c AS (SELECT f.employee_id, e.name, count(*) AS answers, count_if(f.value = 'safe') AS safe
      FROM facts f JOIN employees e ON e.id = f.employee_id GROUP BY 1, 2 HAVING count(*) > 0),
r AS (SELECT CAST(row_number() OVER (ORDER BY safe::DOUBLE / answers DESC, answers DESC, employee_id)
                  AS INTEGER) AS rank, * FROM c)
SELECT rank, employee_id, name, answers::BIGINT AS answers, safe::BIGINT AS safe,
       (((2 * safe * 1000 + answers) // (2 * answers)) / 10.0)::DOUBLE AS safe_rate
FROM r WHERE rank <= 5
"""

TOP_SAFE_COUNT_EMPLOYEES = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY count_if(a.value = 'safe') DESC, c.employee_id) AS INTEGER)
           AS rank, c.employee_id, e.name, count_if(a.value = 'safe')::BIGINT AS safe
  FROM bbs_checklist_answers a JOIN bbs_checklists c ON c.id = a.checklist_id
  JOIN employees e ON e.id = c.employee_id GROUP BY c.employee_id, e.name) WHERE rank <= 5
"""

TOP_UNSAFE_DEPARTMENTS = "WITH " + _SCOPE + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, f.department_id) AS INTEGER) AS rank,
         f.department_id, d.name AS department, count(*)::BIGINT AS count
  FROM facts f JOIN departments d ON d.id = f.department_id
  WHERE f.value = 'unsafe' GROUP BY f.department_id, d.name) WHERE rank <= 5
"""

UNSAFE_DEPARTMENTS_ALL_TIME = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, d.name ASC NULLS FIRST) AS INTEGER) AS rank,
         d.name AS department, count(*)::BIGINT AS count
  FROM bbs_checklist_answers a JOIN bbs_checklists c ON c.id = a.checklist_id
  JOIN departments d ON d.id = c.department_id
  WHERE a.value = 'unsafe' GROUP BY d.name) WHERE rank <= 5
"""

_VIOLATIONS = """
top_emp AS (
  SELECT * FROM (
    SELECT row_number() OVER (ORDER BY count(*) DESC, f.employee_id) AS r, e.name
    FROM facts f JOIN employees e ON e.id = f.employee_id
    WHERE f.value = 'unsafe' GROUP BY f.employee_id, e.name) WHERE r <= 5),
names AS (SELECT DISTINCT name FROM top_emp),
viol AS (
  SELECT e.name AS employee_name, i.label, count(*) AS count
  FROM facts f JOIN employees e ON e.id = f.employee_id JOIN bbs_observation_items i ON i.id = f.item_id
  WHERE f.value = 'unsafe' AND e.name IN (SELECT name FROM names) GROUP BY 1, 2),
ranked AS (
  SELECT employee_name, CAST(row_number() OVER (PARTITION BY employee_name
           ORDER BY count DESC, label ASC NULLS FIRST) AS INTEGER) AS rank, label, count::BIGINT AS count
  FROM viol)
"""

TOP_VIOLATIONS_PER_EMPLOYEE = "WITH " + _SCOPE + "," + _VIOLATIONS + """
SELECT employee_name, rank, label, count FROM ranked WHERE rank <= 5
"""

# ---------------------------------------------------------------- checklist compliance

_BBS_WEEK = """
scoped AS (SELECT * FROM bbs_checklists
           WHERE date_of_observation >= TIMESTAMP '2024-03-04 00:00:00'
             AND date_of_observation < TIMESTAMP '2024-03-10 00:00:00'),
obs AS (SELECT DISTINCT observer FROM scoped),
days AS (SELECT CAST(d AS DATE) AS date FROM range(DATE '2024-03-04', DATE '2024-03-10', INTERVAL 1 DAY) t(d)),
cnt AS (SELECT observer, CAST(date_of_observation AS DATE) AS date, count(*) AS n FROM scoped GROUP BY 1, 2),
grid AS (SELECT o.observer, d.date, coalesce(c.n, 0) AS count
         FROM obs o CROSS JOIN days d LEFT JOIN cnt c ON c.observer = o.observer AND c.date = d.date),
per AS (SELECT observer, count_if(count >= 1) AS days FROM grid GROUP BY observer)
"""

BBS_COMPLIANCE_GRID = "WITH " + _BBS_WEEK + """
SELECT observer, date, count::BIGINT AS count, count >= 1 AS hit, count >= 3 AS meets_target FROM grid
"""

BBS_OBSERVER_COMPLIANCE = "WITH " + _BBS_WEEK + """
SELECT observer, days::INTEGER AS days, ((200 * days + 6) // 12)::INTEGER AS percent FROM per
"""

BBS_OVERALL_COMPLIANCE = "WITH " + _BBS_WEEK + """,
pc AS (SELECT (200 * days + 6) // 12 AS percent FROM per)
SELECT count(*)::BIGINT AS observers,
       CASE WHEN count(*) = 0 THEN 0 ELSE (2 * sum(percent) + count(*)) // (2 * count(*)) END::INTEGER
         AS overall,
       CASE WHEN count(*) = 0 THEN 0 ELSE (2 * sum(percent) + count(*)) // (2 * count(*)) END >= 80
         AS met
FROM pc
"""

BBS_COMPLIANCE_TABLE = "WITH " + _BBS_WEEK + """
SELECT CAST(row_number() OVER (ORDER BY observer) AS INTEGER) AS row_number, observer,
       sum(CASE WHEN date = DATE '2024-03-04' THEN count END)::BIGINT AS mon,
       sum(CASE WHEN date = DATE '2024-03-05' THEN count END)::BIGINT AS tue,
       sum(CASE WHEN date = DATE '2024-03-06' THEN count END)::BIGINT AS wed,
       sum(CASE WHEN date = DATE '2024-03-07' THEN count END)::BIGINT AS thu,
       sum(CASE WHEN date = DATE '2024-03-08' THEN count END)::BIGINT AS fri,
       sum(CASE WHEN date = DATE '2024-03-09' THEN count END)::BIGINT AS sat,
       ((200 * count_if(count >= 1) + 6) // 12)::INTEGER AS percent
FROM grid GROUP BY observer
"""

# ---------------------------------------------------------------- checklist report

FILTER_CHECKLISTS = """
SELECT * FROM bbs_checklists
WHERE department_id = 12 AND date_of_observation >= TIMESTAMP '2024-01-01 00:00:00'
  AND date_of_observation < TIMESTAMP '2024-07-01 00:00:00'
"""

ANSWERS_FOR_CHECKLISTS = """
SELECT a.* FROM bbs_checklist_answers a WHERE a.checklist_id IN (
  SELECT id FROM bbs_checklists
  WHERE department_id = 12 AND date_of_observation >= TIMESTAMP '2024-01-01 00:00:00'
    AND date_of_observation < TIMESTAMP '2024-07-01 00:00:00')
"""

CHECKLIST_DETAILS = """
SELECT row_number() OVER (ORDER BY c.date_of_observation DESC, c.id DESC)::BIGINT AS row_number,
       c.id, c.observer, c.department_id, d.name AS department_name, c.employee_id,
       e.name AS employee_name, c.date_of_observation
FROM bbs_checklists c JOIN departments d ON d.id = c.department_id JOIN employees e ON e.id = c.employee_id
"""

CHECKLIST_MATRIX = """
WITH kept AS (SELECT c.id FROM bbs_checklists c
              WHERE c.department_id IN (SELECT id FROM departments)
                AND c.employee_id IN (SELECT id FROM employees)),
latest AS (SELECT checklist_id, item_id, arg_max(value, answer_seq) AS value
           FROM bbs_checklist_answers GROUP BY 1, 2)
SELECT k.id AS checklist_id, i.id AS item_id,
       coalesce(upper(substr(l.value, 1, 1)) || substr(l.value, 2), '-') AS cell
FROM kept k CROSS JOIN (SELECT id FROM bbs_observation_items WHERE is_active) i
LEFT JOIN latest l ON l.checklist_id = k.id AND l.item_id = i.id
"""

LIST_ITEMS = """
SELECT CAST(row_number() OVER (ORDER BY id) AS INTEGER) AS position, id, label
FROM bbs_observation_items WHERE is_active
"""

SEARCH_EMPLOYEES = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY name, id) AS INTEGER) AS position, id, name
  FROM employees WHERE department_id = 2 AND name ILIKE '%ren%') WHERE position <= 10
"""

EMPLOYEE_DIRECTORY = """
SELECT row_number() OVER (ORDER BY e.id DESC)::BIGINT AS position, e.id, e.name, e.department_id,
       d.name AS department_name
FROM employees e LEFT JOIN departments d ON d.id = e.department_id
"""

LIST_DEPARTMENTS_BY_NAME = """
SELECT CAST(row_number() OVER (ORDER BY name ASC NULLS FIRST, id) AS INTEGER) AS position, id, name
FROM departments
"""

LIST_EMPLOYEES_BY_NAME = """
SELECT row_number() OVER (ORDER BY name ASC NULLS FIRST, id)::BIGINT AS position, id, name FROM employees
"""

LIST_USERS_BY_NAME = """
SELECT CAST(row_number() OVER (ORDER BY username, id) AS INTEGER) AS position, id, username FROM users
"""

AVAILABLE_NAMES = """
SELECT DISTINCT name FROM admin_changes
WHERE entity = 'user' AND action = 'add' AND name IS NOT NULL AND name <> ''
  AND name NOT IN (SELECT username FROM users)
  AND name NOT IN (SELECT observer FROM bbs_checklists WHERE observer IS NOT NULL)
"""

# ---------------------------------------------------------------- edits

DELETE_OBSERVATIONS = """
SELECT * FROM observations
WHERE id NOT IN (SELECT observation_id FROM observation_changes WHERE kind = 'delete')
"""

RELEASED_PHOTOS = """
WITH del AS (SELECT observation_id AS id FROM observation_changes WHERE kind = 'delete'),
paths AS (SELECT id, initial_image_data_url AS path FROM observations
          UNION ALL SELECT id, corrective_photo_data_url FROM observations)
SELECT DISTINCT path FROM paths
WHERE id IN (SELECT id FROM del) AND path IS NOT NULL AND path <> ''
  AND path NOT IN (SELECT path FROM paths WHERE id NOT IN (SELECT id FROM del) AND path IS NOT NULL)
"""

APPLY_STATUS_UPDATES = """
WITH u AS (
  SELECT observation_id, arg_max(struct_pack(status := status, p := corrective_photo_path,
                                             n := corrective_photo_name), change_seq) AS u
  FROM observation_changes
  WHERE kind = 'status' AND status IS NOT NULL AND status NOT IN ('', '0') GROUP BY 1)
SELECT o.id, o."timestamp", o.category, o.observation_type, o.description, o.corrective_actions,
       o.preventive_actions, o.location, o.assign_to, o.due_date,
       CASE WHEN u.u IS NULL THEN o.status ELSE u.u.status END AS status,
       o.generated_by, o.initial_image_data_url, o.initial_image_filename,
       CASE WHEN u.u IS NULL THEN o.corrective_photo_data_url ELSE u.u.p END AS corrective_photo_data_url,
       CASE WHEN u.u IS NULL THEN o.corrective_photo_filename ELSE u.u.n END AS corrective_photo_filename
FROM observations o LEFT JOIN u ON u.observation_id = o.id
"""

DELETE_OBSERVERS = """
SELECT * FROM bbs_checklists WHERE observer NOT IN (
  SELECT name FROM admin_changes WHERE entity = 'observer' AND action = 'delete' AND name IS NOT NULL)
"""

TOGGLE_ITEMS = """
SELECT i.id, i.label,
       CASE WHEN coalesce(t.n, 0) % 2 = 1 THEN NOT i.is_active ELSE i.is_active END AS is_active
FROM bbs_observation_items i LEFT JOIN (
  SELECT item_id, count(*) AS n FROM admin_changes WHERE entity = 'item' AND action = 'toggle'
  GROUP BY 1) t ON t.item_id = i.id
"""

INGEST_COMMENTS = r"""
WITH t AS (SELECT observation_id, "user",
                  regexp_replace(comment_text, '^[ \t\n\r\x00\x0B]+|[ \t\n\r\x00\x0B]+$', '', 'g') AS txt,
                  created_at FROM comments)
SELECT observation_id, coalesce("user", 'Anonymous') AS "user", txt AS comment_text, created_at
FROM t WHERE txt <> ''
"""


# ---------------------------------------------------------------- ingestion


def _moment(col: str) -> str:
    """SQL for the zone-less moment a posted 'YYYY-MM-DD[T ]HH:MM[:SS]' text names, else NULL."""
    return f"""CASE WHEN regexp_matches({col}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}})?$')
      AND CAST(substr({col}, 12, 2) AS INTEGER) < 24 AND CAST(substr({col}, 15, 2) AS INTEGER) < 60
      AND (length({col}) = 16 OR CAST(substr({col}, 18, 2) AS INTEGER) < 60)
     THEN TRY_CAST(replace({col}, 'T', ' ') AS TIMESTAMP) END"""


def _day(col: str) -> str:
    return f"""CASE WHEN regexp_matches({col}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
     THEN TRY_CAST({col} AS DATE) END"""


def _empty(col: str) -> str:
    return f"({col} IS NULL OR {col} IN ('', '0'))"


_SUBMISSIONS = f"""
subs AS (SELECT DISTINCT * FROM observation_submissions),
judged AS (
  SELECT *, {_moment('"timestamp"')} AS ts,
         CASE WHEN {_empty('"timestamp"')} THEN 'missing_timestamp'
              WHEN {_empty('category')} THEN 'missing_category'
              WHEN {_empty('description')} THEN 'missing_description'
              WHEN {_moment('"timestamp"')} IS NULL THEN 'bad_timestamp' END AS reason
  FROM subs)
"""

INGEST_OBSERVATIONS = "WITH " + _SUBMISSIONS + """
SELECT submission_id AS id, ts AS "timestamp", coalesce(category, '') AS category,
       coalesce(observation_type, '') AS observation_type, coalesce(description, '') AS description,
       coalesce(corrective_actions, '') AS corrective_actions,
       coalesce(preventive_actions, '') AS preventive_actions, coalesce(location, '') AS location,
       coalesce(assign_to, '') AS assign_to, """ + _day("due_date") + """ AS due_date,
       coalesce(status, 'Open') AS status, coalesce(username, 'Anonymous') AS generated_by,
       CASE WHEN initial_image_name IS NOT NULL AND initial_image_name <> ''
            THEN 'uploads/' || lower(lpad(hex(submission_id), 16, '0')) || '_'
                 || regexp_replace(regexp_extract(initial_image_name, '[^/]*$'), '[^A-Za-z0-9._-]', '', 'g')
       END AS initial_image_data_url,
       CASE WHEN initial_image_name <> '' THEN initial_image_name END AS initial_image_filename,
       CAST(NULL AS VARCHAR) AS corrective_photo_data_url,
       CAST(NULL AS VARCHAR) AS corrective_photo_filename
FROM judged WHERE reason IS NULL
"""

OBSERVATION_SUBMISSION_REJECTS = "WITH " + _SUBMISSIONS + """
SELECT submission_id, submitted_at, reason FROM judged WHERE reason IS NOT NULL
"""

PHOTO_MANIFEST = """
SELECT DISTINCT submission_id, initial_image_name AS original_name,
       regexp_replace(regexp_extract(initial_image_name, '[^/]*$'), '[^A-Za-z0-9._-]', '', 'g') AS safe_name,
       'uploads/' || lower(lpad(hex(submission_id), 16, '0')) || '_'
         || regexp_replace(regexp_extract(initial_image_name, '[^/]*$'), '[^A-Za-z0-9._-]', '', 'g')
         AS target_path
FROM observation_submissions WHERE initial_image_name IS NOT NULL AND initial_image_name <> ''
"""

_ID_TEXT = "regexp_matches({c}, '^ *[0-9]+ *$') AND TRY_CAST(trim({c}) AS BIGINT) <> 0"

_CHECKLIST_POSTS = f"""
subs AS (SELECT DISTINCT * FROM checklist_submissions),
elems AS (
  SELECT s.submission_id, e.pos, e.elem
  FROM subs s, LATERAL (
    SELECT generate_subscripts(json_extract(s.answers, '$[*]'), 1) AS pos,
           unnest(json_extract(s.answers, '$[*]')) AS elem) e
  WHERE json_valid(s.answers) AND json_type(s.answers) = 'ARRAY'),
elem_ok AS (
  SELECT submission_id,
         bool_and(json_type(elem) = 'OBJECT'
                  AND (json_type(elem -> 'item_id') IN ('UBIGINT', 'BIGINT')
                       OR (json_type(elem -> 'item_id') = 'VARCHAR'
                           AND regexp_matches(elem ->> 'item_id', '^[0-9]+$')))) AS ok,
         count(*) AS n
  FROM elems GROUP BY 1),
judged AS (
  SELECT s.*, {_moment('s.date_of_observation')} AS ts, e.n,
         CASE WHEN s.observer IS NULL THEN 'missing_observer'
              WHEN s.department_id IS NULL OR NOT ({_ID_TEXT.format(c='s.department_id')}) THEN 'bad_department'
              WHEN s.employee_id IS NULL OR NOT ({_ID_TEXT.format(c='s.employee_id')}) THEN 'bad_employee'
              WHEN {_moment('s.date_of_observation')} IS NULL THEN 'bad_date'
              WHEN e.ok IS NULL OR NOT e.ok OR e.n = 0 THEN 'bad_answers' END AS reason
  FROM subs s LEFT JOIN elem_ok e USING (submission_id))
"""

INGEST_CHECKLISTS = "WITH " + _CHECKLIST_POSTS + """
SELECT submission_id AS id, observer, CAST(trim(department_id) AS BIGINT) AS department_id,
       CAST(trim(employee_id) AS BIGINT) AS employee_id, ts AS date_of_observation,
       n::BIGINT AS answer_count
FROM judged WHERE reason IS NULL
"""

CHECKLIST_SUBMISSION_ANSWERS = "WITH " + _CHECKLIST_POSTS + """
SELECT e.submission_id AS checklist_id, e.pos::INTEGER AS position,
       CAST(e.elem ->> 'item_id' AS BIGINT) AS item_id,
       CASE WHEN json_type(e.elem -> 'value') = 'VARCHAR' AND e.elem ->> 'value' = 'safe'
            THEN 'safe' ELSE 'unsafe' END AS value
FROM elems e WHERE e.submission_id IN (SELECT submission_id FROM judged WHERE reason IS NULL)
"""

CHECKLIST_SUBMISSION_REJECTS = "WITH " + _CHECKLIST_POSTS + """
SELECT submission_id, submitted_at, reason FROM judged WHERE reason IS NOT NULL
"""

# ---------------------------------------------------------------- edits and folds

APPLY_OBSERVATION_EDITS = f"""
WITH e AS (
  SELECT observation_id, arg_max(struct_pack(
           ts := {_moment('"timestamp"')}, category := category, observation_type := observation_type,
           description := description, corrective_actions := corrective_actions,
           preventive_actions := preventive_actions, location := location, assign_to := assign_to,
           due_date := due_date, status := status, path := initial_image_path), change_seq) AS e
  FROM observation_changes
  WHERE kind = 'edit' AND {_moment('"timestamp"')} IS NOT NULL
    AND observation_id IN (SELECT id FROM observations)
  GROUP BY 1)
SELECT o.id,
       CASE WHEN e.e IS NULL THEN o."timestamp" ELSE e.e.ts END AS "timestamp",
       CASE WHEN e.e IS NULL THEN o.category ELSE coalesce(e.e.category, '') END AS category,
       CASE WHEN e.e IS NULL THEN o.observation_type ELSE coalesce(e.e.observation_type, '') END
         AS observation_type,
       CASE WHEN e.e IS NULL THEN o.description ELSE coalesce(e.e.description, '') END AS description,
       CASE WHEN e.e IS NULL THEN o.corrective_actions ELSE coalesce(e.e.corrective_actions, '') END
         AS corrective_actions,
       CASE WHEN e.e IS NULL THEN o.preventive_actions ELSE coalesce(e.e.preventive_actions, '') END
         AS preventive_actions,
       CASE WHEN e.e IS NULL THEN o.location ELSE coalesce(e.e.location, '') END AS location,
       CASE WHEN e.e IS NULL THEN o.assign_to ELSE coalesce(e.e.assign_to, '') END AS assign_to,
       CASE WHEN e.e IS NULL THEN o.due_date ELSE {_day('e.e.due_date')} END AS due_date,
       CASE WHEN e.e IS NULL THEN o.status ELSE coalesce(e.e.status, 'Open') END AS status,
       o.generated_by,
       CASE WHEN e.e IS NULL THEN o.initial_image_data_url
            ELSE coalesce(e.e.path, o.initial_image_data_url) END AS initial_image_data_url,
       o.initial_image_filename, o.corrective_photo_data_url, o.corrective_photo_filename
FROM observations o LEFT JOIN e ON e.observation_id = o.id
"""

RENAME_OBSERVERS = """
WITH r AS (
  SELECT name, arg_max(new_name, change_seq) AS new_name FROM admin_changes
  WHERE entity = 'observer' AND action = 'rename' AND name IS NOT NULL GROUP BY name),
claims AS (SELECT new_name, count(*) AS n FROM r WHERE new_name IS NOT NULL AND new_name <> ''
           GROUP BY new_name),
ok AS (
  SELECT r.name, r.new_name FROM r LEFT JOIN claims c USING (new_name)
  WHERE r.new_name IS NOT NULL AND r.new_name <> ''
    AND (r.new_name = r.name OR r.new_name NOT IN (SELECT observer FROM bbs_checklists))
    AND coalesce(c.n, 0) <= 1)
SELECT c.id, coalesce(ok.new_name, c.observer) AS observer
FROM bbs_checklists c LEFT JOIN ok ON ok.name = c.observer
"""


def _fold(base: str, entity: str, target: str, add_ok: str, edit_ok: str, cols: str,
          added_cols: str, edited: str) -> str:
    """Sequential add/edit/delete of one dimension table, with fresh ids above all that are in use anywhere."""
    facts = "bbs_checklists" + (" UNION ALL SELECT department_id FROM employees" if entity == "department" else "")
    return f"""
WITH ch AS (SELECT * FROM admin_changes WHERE entity = '{entity}'),
top AS (SELECT coalesce(max(id), 0) AS m FROM (
  SELECT id FROM {base} UNION ALL SELECT {target} FROM ch UNION ALL SELECT {target} FROM {facts})),
rows AS (
  SELECT id, {cols}, -1 AS since FROM {base}
  UNION ALL
  SELECT (SELECT m FROM top) + row_number() OVER (ORDER BY change_seq), {added_cols}, change_seq
  FROM ch WHERE action = 'add' AND {add_ok}),
ed AS (
  SELECT r.id, arg_max(struct_pack(name := c.name, department_id := c.department_id), c.change_seq)
           AS v
  FROM rows r JOIN ch c ON c.{target} = r.id AND c.change_seq > r.since
  WHERE c.action = 'edit' AND {edit_ok} GROUP BY r.id),
gone AS (
  SELECT DISTINCT r.id FROM rows r JOIN ch c ON c.{target} = r.id AND c.change_seq > r.since
  WHERE c.action = 'delete')
SELECT {edited} FROM rows r LEFT JOIN ed USING (id) WHERE r.id NOT IN (SELECT id FROM gone)
"""


APPLY_DEPARTMENT_CHANGES = _fold(
    "departments", "department", "department_id", "name IS NOT NULL AND name <> ''",
    "c.name IS NOT NULL AND c.name <> ''", "name", "name",
    "r.id, CASE WHEN ed.v IS NULL THEN r.name ELSE ed.v.name END AS name")

APPLY_EMPLOYEE_CHANGES = _fold(
    "employees", "employee", "employee_id",
    "name IS NOT NULL AND name <> '' AND department_id IS NOT NULL",
    "c.name IS NOT NULL AND c.name <> '' AND c.department_id IS NOT NULL",
    "name, department_id", "name, department_id",
    "r.id, CASE WHEN ed.v IS NULL THEN r.name ELSE ed.v.name END AS name, "
    "CASE WHEN ed.v IS NULL THEN r.department_id ELSE ed.v.department_id END AS department_id")

APPLY_ITEM_CHANGES = """
WITH ch AS (SELECT * FROM admin_changes WHERE entity = 'item'),
top AS (SELECT coalesce(max(id), 0) AS m FROM (
  SELECT id FROM bbs_observation_items UNION ALL SELECT item_id FROM ch
  UNION ALL SELECT item_id FROM bbs_checklist_answers)),
rows AS (
  SELECT id, label, is_active, -1 AS since FROM bbs_observation_items
  UNION ALL
  SELECT (SELECT m FROM top) + row_number() OVER (ORDER BY change_seq), name, true, change_seq
  FROM ch WHERE action = 'add' AND name IS NOT NULL AND name <> ''),
ed AS (
  SELECT r.id, arg_max(c.name, c.change_seq) AS label FROM rows r
  JOIN ch c ON c.item_id = r.id AND c.change_seq > r.since
  WHERE c.action = 'edit' AND c.name IS NOT NULL AND c.name <> '' GROUP BY r.id),
fl AS (
  SELECT r.id, count(*) AS n FROM rows r JOIN ch c ON c.item_id = r.id AND c.change_seq > r.since
  WHERE c.action = 'toggle' GROUP BY r.id),
gone AS (
  SELECT DISTINCT r.id FROM rows r JOIN ch c ON c.item_id = r.id AND c.change_seq > r.since
  WHERE c.action = 'delete')
SELECT r.id, coalesce(ed.label, r.label) AS label,
       CASE WHEN coalesce(fl.n, 0) % 2 = 1 THEN NOT r.is_active ELSE r.is_active END AS is_active
FROM rows r LEFT JOIN ed USING (id) LEFT JOIN fl USING (id) WHERE r.id NOT IN (SELECT id FROM gone)
"""

# ---------------------------------------------------------------- tables and report rows

_TABLE_COLUMNS = (("departments", 2), ("bbs_observation_items", 3), ("users", 2), ("employees", 3),
                  ("observations", 16), ("comments", 4), ("bbs_checklists", 5),
                  ("bbs_checklist_answers", 4))

LOAD_SAFETY_TABLES = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*)::BIGINT AS row_count, {cols}::INTEGER AS column_count "
    f"FROM {name}" for name, cols in _TABLE_COLUMNS)

CLUSTER_TABLES = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*)::BIGINT AS row_count FROM {name}"
    for name, _cols in _TABLE_COLUMNS)

OBSERVATION_REPORT_SUMMARY = """
SELECT count(*)::BIGINT AS total, count_if(status = 'Open')::BIGINT AS open,
       count_if(status = 'Closed')::BIGINT AS closed,
       count_if(observation_type = 'Unsafe Act')::BIGINT AS unsafe_acts,
       count_if(observation_type = 'Unsafe Condition')::BIGINT AS unsafe_conditions,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE
         ((2 * count_if(status = 'Closed') * 10000 + count(*)) // (2 * count(*))) / 100.0 END::DOUBLE
         AS closure_rate
FROM observations
WHERE category = 'mechanical' AND status = 'Open'
  AND "timestamp" >= TIMESTAMP '2024-01-01 00:00:00' AND "timestamp" < TIMESTAMP '2024-04-01 00:00:00'
"""

REPORT_WITH_PHOTOS = """
WITH photo AS (SELECT path, arg_max(content, file_id) AS content FROM photo_files WHERE path <> '' GROUP BY path)
SELECT r.*, o.initial_image_data_url, o.corrective_photo_data_url,
       b.content AS before_image, a.content AS after_image
FROM (""" + OBSERVATION_REPORT_ROWS + """) r JOIN observations o USING (id)
LEFT JOIN photo b ON b.path = o.initial_image_data_url
LEFT JOIN photo a ON a.path = o.corrective_photo_data_url
"""

RENAME_OBSERVERS_REFUSED = """
WITH r AS (
  SELECT name, arg_max(struct_pack(new_name := new_name, change_seq := change_seq), change_seq) AS r
  FROM admin_changes
  WHERE entity = 'observer' AND action = 'rename' AND name IS NOT NULL GROUP BY name),
c AS (SELECT name, r.new_name AS new_name, r.change_seq AS change_seq FROM r),
claims AS (SELECT new_name, count(*) AS n FROM c WHERE new_name IS NOT NULL AND new_name <> ''
           GROUP BY new_name),
judged AS (
  SELECT c.change_seq, c.name, c.new_name,
         CASE WHEN c.new_name IS NULL OR c.new_name = '' THEN 'empty_name'
              WHEN c.new_name <> c.name AND c.new_name IN (SELECT observer FROM bbs_checklists)
                THEN 'name_taken'
              WHEN coalesce(k.n, 0) > 1 THEN 'duplicate_target' END AS reason
  FROM c LEFT JOIN claims k USING (new_name))
SELECT change_seq, name, new_name, reason FROM judged WHERE reason IS NOT NULL
"""

OBSERVATION_CHANGE_BATCH = f"""
WITH ch AS (SELECT *, {_moment('"timestamp"')} AS ts FROM observation_changes),
gone AS (SELECT DISTINCT observation_id AS id FROM ch WHERE kind = 'delete'),
e AS (
  SELECT observation_id AS id,
         arg_max(struct_pack(seq := change_seq, ts := ts, category := category,
                             observation_type := observation_type, description := description,
                             corrective_actions := corrective_actions,
                             preventive_actions := preventive_actions, location := location,
                             assign_to := assign_to, due_date := due_date, status := status),
                 change_seq) AS e,
         arg_max(initial_image_path, CASE WHEN initial_image_path IS NOT NULL THEN change_seq END)
           AS photo
  FROM ch WHERE kind = 'edit' AND ts IS NOT NULL GROUP BY 1),
u AS (
  SELECT observation_id AS id,
         arg_max(struct_pack(seq := change_seq, status := status, p := corrective_photo_path,
                             n := corrective_photo_name), change_seq) AS u
  FROM ch WHERE kind = 'status' AND status IS NOT NULL AND status NOT IN ('', '0') GROUP BY 1)
SELECT o.id,
       CASE WHEN e.e IS NULL THEN o."timestamp" ELSE e.e.ts END AS "timestamp",
       CASE WHEN e.e IS NULL THEN o.category ELSE coalesce(e.e.category, '') END AS category,
       CASE WHEN e.e IS NULL THEN o.observation_type ELSE coalesce(e.e.observation_type, '') END
         AS observation_type,
       CASE WHEN e.e IS NULL THEN o.description ELSE coalesce(e.e.description, '') END AS description,
       CASE WHEN e.e IS NULL THEN o.corrective_actions ELSE coalesce(e.e.corrective_actions, '') END
         AS corrective_actions,
       CASE WHEN e.e IS NULL THEN o.preventive_actions ELSE coalesce(e.e.preventive_actions, '') END
         AS preventive_actions,
       CASE WHEN e.e IS NULL THEN o.location ELSE coalesce(e.e.location, '') END AS location,
       CASE WHEN e.e IS NULL THEN o.assign_to ELSE coalesce(e.e.assign_to, '') END AS assign_to,
       CASE WHEN e.e IS NULL THEN o.due_date ELSE {_day('e.e.due_date')} END AS due_date,
       CASE WHEN u.u IS NOT NULL AND (e.e IS NULL OR u.u.seq > e.e.seq) THEN u.u.status
            WHEN e.e IS NOT NULL THEN coalesce(e.e.status, 'Open') ELSE o.status END AS status,
       o.generated_by,
       coalesce(e.photo, o.initial_image_data_url) AS initial_image_data_url,
       o.initial_image_filename,
       CASE WHEN u.u IS NULL THEN o.corrective_photo_data_url ELSE u.u.p END AS corrective_photo_data_url,
       CASE WHEN u.u IS NULL THEN o.corrective_photo_filename ELSE u.u.n END AS corrective_photo_filename
FROM observations o LEFT JOIN e USING (id) LEFT JOIN u USING (id)
WHERE o.id NOT IN (SELECT id FROM gone)
"""

# ---------------------------------------------------------------- streams: final results

STREAM_DAILY_REPORT_COUNTS = """
SELECT generated_by, CAST("timestamp" AS DATE) AS date, count(*)::BIGINT AS count
FROM observations GROUP BY 1, 2
"""

STREAM_UNSAFE_ITEM_COUNTS = """
SELECT CAST(date_trunc('week', c.date_of_observation) AS DATE) AS week_start, a.item_id,
       count(*)::BIGINT AS count
FROM bbs_checklist_answers a JOIN bbs_checklists c ON c.id = a.checklist_id
WHERE a.value = 'unsafe' GROUP BY 1, 2
"""


MERGE_DOUBLE_SUBMISSIONS = """
WITH sets AS (
  SELECT min(id) AS id, list_sort(list(id)) AS ids FROM observations
  GROUP BY generated_by, timestamp, description),
members AS (SELECT id, unnest(ids) AS member FROM sets),
counts AS (SELECT m.id, count(*) AS n FROM members m JOIN comments c ON c.observation_id = m.member
           GROUP BY m.id)
SELECT s.id, s.ids[2:] AS merged_ids, coalesce(n, 0) AS comment_count
FROM sets s LEFT JOIN counts USING (id)
"""

PHOTO_STORE_AUDIT = """
WITH named AS (
  SELECT path, count(*) AS uses FROM (
    SELECT initial_image_data_url AS path FROM observations
    UNION ALL SELECT corrective_photo_data_url FROM observations)
  WHERE path <> '' GROUP BY path),
kept AS (SELECT path, count(*) AS files, sum(octet_length(content)) AS bytes FROM photo_files GROUP BY path)
SELECT path, CASE WHEN files IS NULL THEN 'lost' WHEN uses IS NULL THEN 'unused' ELSE 'linked' END AS state,
       coalesce(uses, 0) AS uses, coalesce(files, 0) AS files, coalesce(bytes, 0) AS bytes
FROM named FULL JOIN kept USING (path)
"""

DELETE_CHECKLISTS = """
SELECT * FROM bbs_checklists WHERE id NOT IN (SELECT checklist_id FROM checklist_deletes)
"""

# Lists keep their order; shares are exact to one decimal for the counts at hand.
BBS_ALL_TIME_DASHBOARD = """
WITH facts AS (
  SELECT a.value, a.item_id, c.employee_id, c.department_id
  FROM bbs_checklist_answers a JOIN bbs_checklists c ON c.id = a.checklist_id),
total AS (
  SELECT count(*) FILTER (value = 'safe') AS s, count(*) FILTER (value = 'unsafe') AS u
  FROM bbs_checklist_answers),
item AS (
  SELECT i.id, i.label, count(*) AS n FROM bbs_checklist_answers a
  JOIN bbs_observation_items i ON i.id = a.item_id WHERE a.value = 'unsafe'
  GROUP BY ALL ORDER BY n DESC, i.id LIMIT 5),
risky AS (
  SELECT e.id, e.name, count(*) AS n FROM facts f JOIN employees e ON e.id = f.employee_id
  WHERE f.value = 'unsafe' GROUP BY ALL ORDER BY n DESC, e.id LIMIT 5),
careful AS (
  SELECT e.id, e.name, count(*) FILTER (f.value = 'safe') AS n
  FROM facts f JOIN employees e ON e.id = f.employee_id GROUP BY e.id, e.name ORDER BY n DESC, e.id LIMIT 5),
place AS (
  SELECT d.name, count(*) AS n FROM facts f JOIN departments d ON d.id = f.department_id
  WHERE f.value = 'unsafe' GROUP BY d.name ORDER BY n DESC, d.name LIMIT 5),
today AS (
  SELECT observer, count(*) AS n FROM bbs_checklists
  WHERE date_of_observation::DATE = DATE '2024-06-28' GROUP BY observer)
SELECT (SELECT count(*) FROM bbs_checklists) AS total_reports,
  (SELECT count(DISTINCT observer) FROM bbs_checklists) AS unique_observers,
  (SELECT round(count(*) / count(DISTINCT observer), 2) FROM bbs_checklists) AS avg_per_user,
  (SELECT round(100 * s / (s + u), 1) FROM total) AS safe_pct,
  (SELECT round(100 * u / (s + u), 1) FROM total) AS unsafe_pct,
  (SELECT list(row(label, n) ORDER BY n DESC, id) FROM item) AS violated_items,
  (SELECT list(row(name, n) ORDER BY n DESC, id) FROM risky) AS unsafe_emps,
  (SELECT list(row(name, n) ORDER BY n DESC, id) FROM careful) AS safe_emps,
  (SELECT list(row(name, n) ORDER BY n DESC, name) FROM place) AS unsafe_locations,
  (SELECT list(row(observer, n) ORDER BY observer) FROM today) AS daily_submissions
"""

OVERDUE_WORKLIST = """
WITH newest AS (
  SELECT observation_id AS id, arg_max(comment_text, struct_pack(t := created_at, c := encode(comment_text))) AS last_comment
  FROM comments GROUP BY 1)
SELECT coalesce(o.assign_to, '') AS assign_to,
       row_number() OVER (PARTITION BY coalesce(o.assign_to, '') ORDER BY o.due_date, o.id) AS position,
       o.id, o.location, o.due_date, CAST(DATE '2024-12-30' - o.due_date AS INTEGER) AS days_late, n.last_comment
FROM observations o LEFT JOIN newest n USING (id)
WHERE o.due_date < DATE '2024-12-30' AND o.status IS DISTINCT FROM 'Closed'
"""

_JUDGED_ANSWERS = """
judged AS (
  SELECT c.employee_id, a.item_id, a.value, a.answer_seq, c.date_of_observation AS seen
  FROM bbs_checklist_answers a JOIN bbs_checklists c ON c.id = a.checklist_id WHERE a.value IN ('safe', 'unsafe'))"""

EMPLOYEE_RISK_RATIO = f"""
WITH {_JUDGED_ANSWERS},
rates AS (SELECT item_id, count(*) FILTER (value = 'unsafe') / count(*) AS rate FROM judged GROUP BY 1),
sums AS (SELECT employee_id, count(*) AS answers, count(*) FILTER (value = 'unsafe') AS unsafe, sum(rate) AS expected
         FROM judged JOIN rates USING (item_id) GROUP BY 1)
SELECT e.id AS employee_id, e.name, answers, unsafe, expected,
       CASE WHEN expected > 0 THEN unsafe / expected END AS ratio
FROM employees e JOIN sums s ON s.employee_id = e.id
"""

UNRESOLVED_BEHAVIOURS = f"""
WITH {_JUDGED_ANSWERS},
later AS (
  SELECT *, count(*) FILTER (value = 'safe') OVER (
    PARTITION BY employee_id, item_id ORDER BY seen DESC, answer_seq DESC) AS safe_after FROM judged)
SELECT l.employee_id, l.item_id, e.name, i.label, min(l.seen) AS since, count(*) AS times
FROM later l JOIN employees e ON e.id = l.employee_id JOIN bbs_observation_items i ON i.id = l.item_id AND i.is_active
WHERE l.safe_after = 0 GROUP BY 1, 2, 3, 4
"""

REFRESH_DAILY_TOTALS = f"""
WITH store AS (
  SELECT * FROM observations
  UNION ALL SELECT * FROM ({INGEST_OBSERVATIONS}) WHERE id NOT IN (SELECT id FROM observations)),
changed AS ({OBSERVATION_CHANGE_BATCH.replace("FROM observations o", "FROM store o")}),
long AS (
  SELECT CAST("timestamp" AS DATE) AS date, status, due_date, unnest([
    {{'breakdown': 'category', 'value': category}}, {{'breakdown': 'location', 'value': location}},
    {{'breakdown': 'generated_by', 'value': generated_by}},
    {{'breakdown': 'observation_type', 'value': observation_type}}], recursive := true) FROM changed)
SELECT date, breakdown, value, count(*) AS total, count(*) FILTER (status = 'Open') AS open,
       count(*) FILTER (status = 'Closed') AS closed,
       count(*) FILTER (status = 'Closed' AND date <= due_date) AS ontime
FROM long GROUP BY ALL
"""

STREAM_OBSERVER_COMPLIANCE = f"""
WITH every AS (
  SELECT observer, CAST(date_of_observation AS DATE) AS day FROM bbs_checklists
  UNION ALL SELECT observer, CAST(date_of_observation AS DATE) FROM ({INGEST_CHECKLISTS})
  WHERE id NOT IN (SELECT id FROM bbs_checklists))
SELECT observer, CAST(date_trunc('week', day) AS DATE) AS week_start, count(*) AS checklists,
       CAST(count(DISTINCT day) AS INTEGER) AS days,
       CAST((200 * count(DISTINCT day) + 6) // 12 AS INTEGER) AS percent
FROM every WHERE dayofweek(day) <> 0 GROUP BY 1, 2
"""


BY_JOB: dict[str, str] = {
    "observation_kpis": OBSERVATION_KPIS,
    "observation_summary": OBSERVATION_SUMMARY,
    "observation_kpis_by_month": OBSERVATION_KPIS_BY_MONTH,
    "count_by_category": COUNT_BY_CATEGORY,
    "count_by_location": COUNT_BY_LOCATION,
    "count_by_reporter": COUNT_BY_REPORTER,
    "count_by_type": COUNT_BY_TYPE,
    "top_reporters": TOP_REPORTERS,
    "location_status": LOCATION_STATUS,
    "status_share": STATUS_SHARE,
    "filter_options": FILTER_OPTIONS,
    "filter_observations": FILTER_OBSERVATIONS,
    "observations_by_id": OBSERVATIONS_BY_ID,
    "observation_report_rows": OBSERVATION_REPORT_ROWS,
    "page_observations": PAGE_OBSERVATIONS,
    "report_page_starts": REPORT_PAGE_STARTS,
    "observation_report_page": OBSERVATION_REPORT_PAGE,
    "comment_counts": COMMENT_COUNTS,
    "comment_threads": COMMENT_THREADS,
    "sor_compliance_grid": SOR_COMPLIANCE_GRID,
    "sor_user_compliance": SOR_USER_COMPLIANCE,
    "sor_leadership_compliance": SOR_LEADERSHIP_COMPLIANCE,
    "sor_weekly_compliance": SOR_WEEKLY_COMPLIANCE,
    "sor_compliance_history": SOR_COMPLIANCE_HISTORY,
    "sor_leadership_by_week": SOR_LEADERSHIP_BY_WEEK,
    "scope_checklists": SCOPE_CHECKLISTS,
    "answer_facts": ANSWER_FACTS,
    "bbs_kpis": BBS_KPIS,
    "bbs_kpis_by_department": BBS_KPIS_BY_DEPARTMENT,
    "observer_activity": OBSERVER_ACTIVITY,
    "daily_submissions": DAILY_SUBMISSIONS,
    "top_unsafe_items": TOP_UNSAFE_ITEMS,
    "top_unsafe_employees": TOP_UNSAFE_EMPLOYEES,
    "top_safe_rate_employees": TOP_SAFE_RATE_EMPLOYEES,
    "top_safe_count_employees": TOP_SAFE_COUNT_EMPLOYEES,
    "top_unsafe_departments": TOP_UNSAFE_DEPARTMENTS,
    "unsafe_departments_all_time": UNSAFE_DEPARTMENTS_ALL_TIME,
    "top_violations_per_employee": TOP_VIOLATIONS_PER_EMPLOYEE,
    "bbs_compliance_grid": BBS_COMPLIANCE_GRID,
    "bbs_observer_compliance": BBS_OBSERVER_COMPLIANCE,
    "bbs_overall_compliance": BBS_OVERALL_COMPLIANCE,
    "bbs_compliance_table": BBS_COMPLIANCE_TABLE,
    "filter_checklists": FILTER_CHECKLISTS,
    "answers_for_checklists": ANSWERS_FOR_CHECKLISTS,
    "checklist_details": CHECKLIST_DETAILS,
    "checklist_matrix": CHECKLIST_MATRIX,
    "list_items": LIST_ITEMS,
    "search_employees": SEARCH_EMPLOYEES,
    "employee_directory": EMPLOYEE_DIRECTORY,
    "list_departments_by_name": LIST_DEPARTMENTS_BY_NAME,
    "list_employees_by_name": LIST_EMPLOYEES_BY_NAME,
    "list_users_by_name": LIST_USERS_BY_NAME,
    "available_names": AVAILABLE_NAMES,
    "delete_observations": DELETE_OBSERVATIONS,
    "released_photos": RELEASED_PHOTOS,
    "apply_status_updates": APPLY_STATUS_UPDATES,
    "delete_observers": DELETE_OBSERVERS,
    "toggle_items": TOGGLE_ITEMS,
    "ingest_comments": INGEST_COMMENTS,
    "ingest_observations": INGEST_OBSERVATIONS,
    "observation_submission_rejects": OBSERVATION_SUBMISSION_REJECTS,
    "photo_manifest": PHOTO_MANIFEST,
    "ingest_checklists": INGEST_CHECKLISTS,
    "checklist_submission_answers": CHECKLIST_SUBMISSION_ANSWERS,
    "checklist_submission_rejects": CHECKLIST_SUBMISSION_REJECTS,
    "apply_observation_edits": APPLY_OBSERVATION_EDITS,
    "rename_observers": RENAME_OBSERVERS,
    "apply_department_changes": APPLY_DEPARTMENT_CHANGES,
    "apply_employee_changes": APPLY_EMPLOYEE_CHANGES,
    "apply_item_changes": APPLY_ITEM_CHANGES,
    "load_safety_tables": LOAD_SAFETY_TABLES,
    "cluster_tables": CLUSTER_TABLES,
    "observation_report_summary": OBSERVATION_REPORT_SUMMARY,
    "report_with_photos": REPORT_WITH_PHOTOS,
    "rename_observers_refused": RENAME_OBSERVERS_REFUSED,
    "observation_change_batch": OBSERVATION_CHANGE_BATCH,
    "merge_double_submissions": MERGE_DOUBLE_SUBMISSIONS,
    "photo_store_audit": PHOTO_STORE_AUDIT,
    "delete_checklists": DELETE_CHECKLISTS,
    "bbs_all_time_dashboard": BBS_ALL_TIME_DASHBOARD,
    "overdue_worklist": OVERDUE_WORKLIST,
    "employee_risk_ratio": EMPLOYEE_RISK_RATIO,
    "unresolved_behaviours": UNRESOLVED_BEHAVIOURS,
    "refresh_daily_totals": REFRESH_DAILY_TOTALS,
}

# The streaming jobs end with the same tables as their batch counterparts.
STREAM_FINAL: dict[str, str] = {
    "stream_ingest_observations": INGEST_OBSERVATIONS,
    "stream_ingest_checklists": INGEST_CHECKLISTS,
    "stream_ingest_comments": INGEST_COMMENTS,
    "stream_daily_report_counts": STREAM_DAILY_REPORT_COUNTS,
    "stream_unsafe_item_counts": STREAM_UNSAFE_ITEM_COUNTS,
    "stream_observation_state": OBSERVATION_CHANGE_BATCH,
    "stream_observer_compliance": STREAM_OBSERVER_COMPLIANCE,
}
