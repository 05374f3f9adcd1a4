"""Reference SQL for the single-table metrics, written for DuckDB.

Each constant states, in plain SQL over the raw tables (``exam_results``,
``placements``, ``faculty_reviews``), what one metric returns. The tests run
them in DuckDB and compare the result with the Spark job, row for row. The
shared ``*_CLEAN`` fragments restate the cleaning rules independently of the
Spark expressions.
"""

from __future__ import annotations

from campus_analytics.functions.expressions import NULL_TOKENS

# Unicode white space as a RE2 character class (RE2's \s is ASCII only).
_WS = r"[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_NUM = r"^" + _WS + r"*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?" + _WS + r"*$"
_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)


def _nt(col: str) -> str:
    return f"CASE WHEN {col} IN ({_TOKENS}) THEN NULL ELSE {col} END"


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def _num(expr: str) -> str:
    return f"CASE WHEN regexp_matches({expr}, '{_NUM}') THEN TRY_CAST({_strip(expr)} AS DOUBLE) END"


def _label(expr: str) -> str:
    return f"lower({_strip(f'coalesce({expr}, ' + chr(39) + 'unknown' + chr(39) + ')')})"


def _r(expr: str, digits: int) -> str:
    scale = 10 ** digits
    return f"(round_even(({expr}) * {scale}, 0) / {scale})"


EXAM_CLEAN = f"""
exam_nt AS (
  SELECT {_nt('prn')} AS prn, {_nt('subjects')} AS subjects, {_nt('marks')} AS marks_raw,
         {_nt('date')} AS date, {_nt('department')} AS department, {_nt('exam_type')} AS exam_type
  FROM exam_results
),
exam_clean AS (
  SELECT *, {_num('marks_raw')} AS marks,
    CASE WHEN {_num('marks_raw')} >= 90 THEN 'A+' WHEN {_num('marks_raw')} >= 80 THEN 'A'
         WHEN {_num('marks_raw')} >= 70 THEN 'B' WHEN {_num('marks_raw')} >= 60 THEN 'C'
         WHEN {_num('marks_raw')} >= 40 THEN 'D' ELSE 'F' END AS grade,
    CASE WHEN lower({_strip('exam_type')}) IN ('internal', 'midterm', 'mid term', 'mid', 'mst')
           THEN 'Internal'
         WHEN lower({_strip('exam_type')}) IN ('external', 'final', 'endterm', 'end term', 'end', 'est')
           THEN 'External'
         ELSE 'Other' END AS exam_category,
    CAST(CASE
      WHEN regexp_matches(date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$')
        THEN year(try_strptime(date, '%Y-%m-%d %H:%M:%S'))
      WHEN regexp_matches(date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
        THEN year(try_strptime(date, '%Y-%m-%d'))
      WHEN regexp_matches(date, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}$')
        THEN year(try_strptime(date, '%m/%d/%Y'))
    END AS INTEGER) AS exam_year
  FROM exam_nt
  WHERE {_num('marks_raw')} IS NOT NULL
)"""

PLACEMENT_CLEAN = f"""
plc_nt AS (
  SELECT {_nt('prn')} AS prn, {_nt('placement')} AS placement, {_nt('department')} AS department,
         {_nt('cgpa')} AS cgpa_raw, {_nt('company')} AS company,
         {_nt('package_lpa')} AS package_raw, {_nt('skills')} AS skills, {_nt('gender')} AS gender
  FROM placements
),
plc_clean AS (
  SELECT *, {_num('cgpa_raw')} AS cgpa, {_num('package_raw')} AS package_lpa,
    CASE WHEN {_label('placement')} IN ('yes', 'true', '1', '1.0', 'placed') THEN 1 ELSE 0 END AS placed,
    CASE WHEN {_label('gender')} IN ('male', 'm', 'man') THEN 'Male'
         WHEN {_label('gender')} IN ('female', 'f', 'woman') THEN 'Female' ELSE 'Other' END
      AS gender_label,
    CASE WHEN {_num('cgpa_raw')} >= 0 AND {_num('cgpa_raw')} < 7 THEN '< 7'
         WHEN {_num('cgpa_raw')} >= 7 AND {_num('cgpa_raw')} < 8 THEN '7-8'
         WHEN {_num('cgpa_raw')} >= 8 AND {_num('cgpa_raw')} < 9 THEN '8-9'
         WHEN {_num('cgpa_raw')} >= 9 AND {_num('cgpa_raw')} < 10.1 THEN '9+' END AS cgpa_band
  FROM plc_nt
  WHERE {_num('cgpa_raw')} IS NOT NULL AND {_num('package_raw')} IS NOT NULL
)"""

REVIEW_CLEAN = f"""
rev_nt AS (
  SELECT {_nt('faculty')} AS faculty, {_nt('review')} AS review, {_nt('department')} AS department,
         {_nt('course_taught')} AS course_taught, {_nt('semester')} AS semester,
         {_nt('student_year')} AS student_year
  FROM faculty_reviews
),
rev_clean AS (
  SELECT * EXCLUDE (review), {_num('review')} AS rating,
         TRY_CAST(round_even({_num('review')}, 0) AS INTEGER) AS rating_bucket
  FROM rev_nt
  WHERE TRY_CAST(round_even({_num('review')}, 0) AS INTEGER) BETWEEN 1 AND 5
)"""


def _with(clean: str, body: str) -> str:
    return f"WITH {clean}\n{body}"


# Exams ----------------------------------------------------------------------

EXAM_OVERALL_AVG_MARK = _with(EXAM_CLEAN, f"""
SELECT {_r('avg(marks)', 2)} AS avg_mark FROM exam_clean HAVING count(*) > 0""")

EXAM_MARKS_BY_DEPARTMENT = _with(EXAM_CLEAN, f"""
SELECT department, {_r('avg(marks)', 2)} AS avg_mark FROM exam_clean
WHERE department IS NOT NULL AND department <> '' GROUP BY department""")

EXAM_GRADE_DISTRIBUTION = _with(EXAM_CLEAN, """
, grades(grade, ordinal) AS (VALUES ('A+', 1), ('A', 2), ('B', 3), ('C', 4), ('D', 5), ('F', 6)),
counts AS (SELECT grade, count(*) AS n FROM exam_clean GROUP BY grade),
total AS (SELECT count(*) AS t FROM exam_clean)
SELECT g.grade, CAST(g.ordinal AS INTEGER) AS ordinal, CAST(coalesce(c.n, 0) AS BIGINT) AS n,
  CASE WHEN t.t > 0 THEN floor(coalesce(c.n, 0) * 100.0 / t.t * 10 + 0.5) / 10 ELSE 0.0 END AS pct
FROM grades g LEFT JOIN counts c USING (grade) CROSS JOIN total t""")

EXAM_MARKS_BY_EXAM_TYPE = _with(EXAM_CLEAN, f"""
, cats(exam_category) AS (VALUES ('Internal'), ('External'))
SELECT c.exam_category, {_r('avg(e.marks)', 2)} AS avg_mark
FROM cats c LEFT JOIN exam_clean e USING (exam_category) GROUP BY c.exam_category""")

EXAM_MARKS_BY_YEAR = _with(EXAM_CLEAN, f"""
SELECT exam_year AS year, {_r('avg(marks)', 2)} AS avg_mark FROM exam_clean
WHERE exam_year IS NOT NULL GROUP BY exam_year""")

EXAM_PASS_RATE = _with(EXAM_CLEAN, """
SELECT CAST(count(*) AS BIGINT) AS n, CAST(count_if(grade <> 'F') AS BIGINT) AS n_passed,
  CASE WHEN count(*) > 0 THEN floor(count_if(grade <> 'F') * 100.0 / count(*) * 10 + 0.5) / 10 END
    AS pass_pct
FROM exam_clean""")

EXAM_PASS_RATE_BY_DEPARTMENT = _with(EXAM_CLEAN, """
, total AS (SELECT floor(count(*) FILTER (grade <> 'F') * 100.0 / count(*) * 10 + 0.5) / 10 AS pct FROM exam_clean)
SELECT department, count(*) AS n, count(*) FILTER (grade <> 'F') AS n_passed,
  floor(count(*) FILTER (grade <> 'F') * 100.0 / count(*) * 10 + 0.5) / 10 AS pass_pct,
  (SELECT pct FROM total) AS overall_pass_pct
FROM exam_clean WHERE department IS NOT NULL AND department <> '' GROUP BY department""")

EXAM_MODAL_GRADE = _with(EXAM_CLEAN, """
, counts AS (SELECT grade, count(*) AS n FROM exam_clean GROUP BY grade)
SELECT grade, CAST(n AS BIGINT) AS n FROM counts
ORDER BY n DESC, list_position(['A+', 'A', 'B', 'C', 'D', 'F'], grade) LIMIT 1""")

EXAM_MARKS_BY_SUBJECT = _with(EXAM_CLEAN, f"""
SELECT subjects AS subject, {_r('avg(marks)', 2)} AS avg_mark, CAST(count(*) AS BIGINT) AS n
FROM exam_clean WHERE subjects IS NOT NULL AND subjects <> '' GROUP BY subjects""")

EXAM_TOP_SUBJECTS = _with(EXAM_CLEAN, f"""
, subj AS (SELECT subjects AS subject, avg(marks) AS m FROM exam_clean
           WHERE subjects IS NOT NULL AND subjects <> '' GROUP BY subjects)
SELECT CAST(row_number() OVER (ORDER BY m DESC, subject) AS INTEGER) AS rank, subject,
       {_r('m', 2)} AS avg_mark
FROM subj QUALIFY rank <= 5""")

EXAM_DEPARTMENT_EXTREMES = _with(EXAM_CLEAN, f"""
, d AS (SELECT department, {_r('avg(marks)', 2)} AS v FROM exam_clean
        WHERE department IS NOT NULL AND department <> '' GROUP BY department)
SELECT (SELECT department FROM d ORDER BY v DESC, department LIMIT 1) AS best_department,
       (SELECT max(v) FROM d) AS best_avg_mark,
       (SELECT department FROM d ORDER BY v, department LIMIT 1) AS worst_department,
       (SELECT min(v) FROM d) AS worst_avg_mark
WHERE EXISTS (SELECT 1 FROM d)""")

EXAM_TYPE_AUDIT = _with(EXAM_CLEAN, """
SELECT DISTINCT exam_type FROM exam_clean
WHERE exam_type IS NOT NULL AND EXISTS (SELECT 1 FROM exam_clean WHERE exam_category = 'Other')
ORDER BY exam_type LIMIT 10""")

EXAM_YEAR_TREND = _with(EXAM_CLEAN, f"""
, y AS (SELECT exam_year AS year, {_r('avg(marks)', 2)} AS avg_mark FROM exam_clean
        WHERE exam_year IS NOT NULL GROUP BY exam_year)
SELECT CAST(row_number() OVER (ORDER BY year) AS INTEGER) AS position, year, avg_mark FROM y
WHERE (SELECT count(avg_mark) FROM y) >= 2""")

# Placements -----------------------------------------------------------------

PLACEMENT_OVERALL_RATE = _with(PLACEMENT_CLEAN, """
SELECT CAST(count(*) AS BIGINT) AS n, CAST(sum(placed) AS BIGINT) AS n_placed,
       printf('%.1f', sum(placed) * 100.0 / count(*)) || '%' AS rate_text
FROM plc_clean HAVING count(*) > 0""")

PLACEMENT_OVERALL_AVG_PACKAGE = _with(PLACEMENT_CLEAN, f"""
SELECT coalesce({_r('avg(CASE WHEN placed = 1 THEN package_lpa END)', 2)}, 0.0) AS avg_package
FROM plc_clean HAVING count(*) > 0""")

PLACEMENT_RATE_BY_DEPARTMENT = _with(PLACEMENT_CLEAN, f"""
SELECT department, {_r('sum(placed) / count(*)', 3)} AS rate FROM plc_clean
WHERE department IS NOT NULL AND department <> '' GROUP BY department""")

PACKAGE_BY_DEPARTMENT = _with(PLACEMENT_CLEAN, f"""
SELECT department, {_r('avg(package_lpa)', 2)} AS avg_package FROM plc_clean
WHERE placed = 1 AND department IS NOT NULL AND department <> '' GROUP BY department""")

CGPA_DISTRIBUTION = _with(PLACEMENT_CLEAN, """
, bands(band, ordinal) AS (VALUES ('< 7', 1), ('7-8', 2), ('8-9', 3), ('9+', 4)),
counts AS (SELECT cgpa_band AS band, count(*) AS n FROM plc_clean GROUP BY cgpa_band)
SELECT b.band, CAST(b.ordinal AS INTEGER) AS ordinal, CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM bands b LEFT JOIN counts c USING (band)""")

CGPA_BY_PLACEMENT = _with(PLACEMENT_CLEAN, f"""
SELECT CASE WHEN placed = 1 THEN 'Placed' ELSE 'Not Placed' END AS status,
       {_r('avg(cgpa)', 2)} AS avg_cgpa
FROM plc_clean GROUP BY placed""")

CGPA_EXTENT = _with(PLACEMENT_CLEAN, """
SELECT greatest(0.0, min(cgpa) - 0.5) AS lo, least(10.0, max(cgpa) + 0.5) AS hi
FROM plc_clean WHERE placed = 1 HAVING count(*) > 0""")

CGPA_PACKAGE_POINTS = _with(PLACEMENT_CLEAN, """
SELECT cgpa, package_lpa FROM plc_clean WHERE placed = 1""")

_CORRELATION = f"""CASE WHEN count(DISTINCT cgpa) > 1 AND count(DISTINCT package_lpa) > 1
  THEN {_r('corr(cgpa, package_lpa)', 3)} END"""

CGPA_PACKAGE_CORRELATION = _with(PLACEMENT_CLEAN, f"""
SELECT department, count(*) AS n, {_CORRELATION} AS correlation,
  (SELECT {_CORRELATION} FROM plc_clean WHERE placed = 1) AS overall_correlation
FROM plc_clean WHERE placed = 1 AND department IS NOT NULL AND department <> '' GROUP BY department""")

STUDENT_OUTCOMES = _with(EXAM_CLEAN + "," + PLACEMENT_CLEAN, f"""
, marks AS (SELECT prn, count(*) AS n_marks, {_r('avg(marks)', 2)} AS avg_mark FROM exam_clean GROUP BY prn),
jobs AS (SELECT prn, max(placed) AS placed, max(package_lpa) FILTER (placed = 1) AS package_lpa
         FROM plc_clean GROUP BY prn)
SELECT prn, coalesce(n_marks, 0) AS n_marks, avg_mark, placed, package_lpa
FROM marks FULL JOIN jobs USING (prn) WHERE prn IS NOT NULL AND prn <> ''""")

_COMPANY = _strip("company")

COMPANY_COUNTS = _with(PLACEMENT_CLEAN, f"""
SELECT {_COMPANY} AS company, CAST(count(*) AS BIGINT) AS n FROM plc_clean
WHERE placed = 1 AND company IS NOT NULL AND {_COMPANY} <> '' GROUP BY 1""")

_SKILLS = f"""
, tokens AS (
  SELECT unnest(list_filter(string_split_regex(lower(skills), '[,;|]|{_WS}'), lambda x: x <> '')) AS skill
  FROM plc_clean WHERE placed = 1 AND skills IS NOT NULL
)"""

SKILL_COUNTS = _with(PLACEMENT_CLEAN, _SKILLS + """
SELECT skill, CAST(count(*) AS BIGINT) AS n FROM tokens GROUP BY skill""")

TOP_COMPANIES = _with(PLACEMENT_CLEAN, f"""
, c AS (SELECT {_COMPANY} AS company, count(*) AS n FROM plc_clean
        WHERE placed = 1 AND company IS NOT NULL AND {_COMPANY} <> '' GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n DESC, company) AS INTEGER) AS rank, company,
       CAST(n AS BIGINT) AS n
FROM c QUALIFY rank <= 10""")

TOP_SKILLS = _with(PLACEMENT_CLEAN, _SKILLS + """
, c AS (SELECT skill, count(*) AS n FROM tokens GROUP BY skill)
SELECT CAST(row_number() OVER (ORDER BY n DESC, skill) AS INTEGER) AS rank, skill,
       CAST(n AS BIGINT) AS n
FROM c QUALIFY rank <= 10""")

GENDER_PLACEMENT = _with(PLACEMENT_CLEAN, """
, g AS (SELECT gender_label AS gender, CAST(count_if(placed = 0) AS BIGINT) AS not_placed,
               CAST(count_if(placed = 1) AS BIGINT) AS placed
        FROM plc_clean GROUP BY gender_label)
SELECT * FROM g WHERE (SELECT count(*) FROM g) >= 2""")

PLACEMENT_DEPARTMENT_EXTREMES = _with(PLACEMENT_CLEAN, f"""
, r AS (SELECT department, {_r('sum(placed) / count(*)', 3)} AS v FROM plc_clean
        WHERE department IS NOT NULL AND department <> '' GROUP BY department),
p AS (SELECT department, {_r('avg(package_lpa)', 2)} AS v FROM plc_clean
      WHERE placed = 1 AND department IS NOT NULL AND department <> '' GROUP BY department)
SELECT (SELECT department FROM r ORDER BY v DESC, department LIMIT 1) AS best_rate_department,
       (SELECT max(v) FROM r) AS best_rate,
       (SELECT department FROM p ORDER BY v DESC, department LIMIT 1) AS best_package_department,
       (SELECT max(v) FROM p) AS best_package
WHERE EXISTS (SELECT 1 FROM r) OR EXISTS (SELECT 1 FROM p)""")

PLACEMENT_LABEL_AUDIT = _with(PLACEMENT_CLEAN, f"""
, u AS (SELECT {_label('placement')} AS label FROM plc_clean
        WHERE {_label('placement')} NOT IN
          ('yes', 'true', '1', '1.0', 'placed', 'no', 'false', '0', '0.0', 'not placed', 'unknown'))
SELECT CAST((SELECT count(*) FROM u) AS BIGINT) AS n_unmapped,
       coalesce((SELECT list(label ORDER BY label) FROM
                   (SELECT DISTINCT label FROM u ORDER BY label LIMIT 5)), []) AS sample""")

PLACEMENT_RATE_ALL_ROWS = f"""
WITH t AS (
  SELECT {_nt('department')} AS department,
         CASE WHEN {_label(_nt('placement'))} IN ('yes', 'true', '1', '1.0', 'placed')
              THEN 1 ELSE 0 END AS placed
  FROM placements WHERE {_num(_nt('cgpa'))} IS NOT NULL
)
SELECT department, {_r('sum(placed) / count(*)', 3)} AS rate FROM t
WHERE department IS NOT NULL AND department <> '' GROUP BY department"""

# Faculty reviews ------------------------------------------------------------

REVIEW_OVERALL_AVG_RATING = _with(REVIEW_CLEAN, f"""
SELECT {_r('avg(rating)', 2)} AS avg_rating FROM rev_clean HAVING count(*) > 0""")

RATING_DISTRIBUTION = _with(REVIEW_CLEAN, """
, b(rating_bucket) AS (VALUES (1), (2), (3), (4), (5)),
c AS (SELECT rating_bucket, count(*) AS n FROM rev_clean GROUP BY rating_bucket)
SELECT CAST(b.rating_bucket AS INTEGER) AS rating_bucket, CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM b LEFT JOIN c USING (rating_bucket)""")

MODAL_RATING = _with(REVIEW_CLEAN, """
SELECT rating_bucket, CAST(count(*) AS BIGINT) AS n FROM rev_clean
GROUP BY rating_bucket ORDER BY n DESC, rating_bucket LIMIT 1""")


def _rating_by(col: str, alias: str) -> str:
    return _with(REVIEW_CLEAN, f"""
SELECT {col} AS {alias}, {_r('avg(rating)', 2)} AS avg_rating FROM rev_clean
WHERE {col} IS NOT NULL AND {col} <> '' GROUP BY {col}""")


RATING_BY_DEPARTMENT = _rating_by("department", "department")
RATING_BY_FACULTY = _rating_by("faculty", "faculty")
RATING_BY_COURSE = _rating_by("course_taught", "course")

RATING_BY_SEMESTER = _with(REVIEW_CLEAN, f"""
, s AS (SELECT semester, {_r('avg(rating)', 2)} AS avg_rating FROM rev_clean
        WHERE semester IS NOT NULL AND semester <> '' GROUP BY semester)
SELECT semester,
  CAST(row_number() OVER (
    ORDER BY TRY_CAST(nullif(regexp_extract(semester, '([0-9]+)$', 1), '') AS BIGINT) NULLS LAST,
             semester) AS INTEGER) AS ordinal,
  avg_rating
FROM s""")

_STUDY_YEARS = f"""
, y AS (SELECT student_year, rating, {_num('student_year')} AS num FROM rev_clean
        WHERE student_year IS NOT NULL AND student_year <> ''),
k AS (
  SELECT CASE WHEN (SELECT count(num) FROM y) > 0
              THEN CAST(CAST(trunc(num) AS BIGINT) AS VARCHAR) ELSE student_year END AS study_year,
         rating
  FROM y WHERE (SELECT count(num) FROM y) = 0 OR num IS NOT NULL
),
sy AS (SELECT study_year, {_r('avg(rating)', 2)} AS avg_rating FROM k GROUP BY study_year)"""

RATING_BY_STUDY_YEAR = _with(REVIEW_CLEAN, _STUDY_YEARS + """
SELECT study_year, avg_rating FROM sy""")

STUDY_YEAR_TREND = _with(REVIEW_CLEAN, _STUDY_YEARS + """
SELECT CAST(row_number() OVER (ORDER BY TRY_CAST(study_year AS BIGINT) NULLS LAST, study_year)
            AS INTEGER) AS position, study_year, avg_rating
FROM sy WHERE (SELECT count(avg_rating) FROM sy) >= 2""")


def _top_rating(col: str, alias: str) -> str:
    return _with(REVIEW_CLEAN, f"""
, t AS (SELECT {col} AS {alias}, {_r('avg(rating)', 2)} AS avg_rating FROM rev_clean
        WHERE {col} IS NOT NULL AND {col} <> '' GROUP BY {col})
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC, {alias}) AS INTEGER) AS rank, {alias},
       avg_rating
FROM t QUALIFY rank <= 5""")


TOP_FACULTY = _top_rating("faculty", "faculty")
TOP_COURSES = _top_rating("course_taught", "course")

REVIEW_DEPARTMENT_EXTREMES = _with(REVIEW_CLEAN, f"""
, d AS (SELECT department, {_r('avg(rating)', 2)} AS v FROM rev_clean
        WHERE department IS NOT NULL AND department <> '' GROUP BY department)
SELECT (SELECT department FROM d ORDER BY v DESC, department LIMIT 1) AS best_department,
       (SELECT max(v) FROM d) AS best_avg_rating,
       (SELECT department FROM d ORDER BY v, department LIMIT 1) AS worst_department,
       (SELECT min(v) FROM d) AS worst_avg_rating
WHERE EXISTS (SELECT 1 FROM d)""")

DROPPED_REVIEW_AUDIT = f"""
SELECT CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count_if({_num(_nt('review'))} IS NULL) AS BIGINT) AS n_dropped
FROM faculty_reviews"""

# Cross-table views ------------------------------------------------------------

_ALL_CLEAN = EXAM_CLEAN + "," + PLACEMENT_CLEAN + "," + REVIEW_CLEAN

_DEPARTMENTS = """
, dl AS (
  SELECT DISTINCT 'exam' AS dataset, upper(department) AS department FROM exam_clean
  WHERE department IS NOT NULL AND department <> ''
  UNION
  SELECT DISTINCT 'placement', upper(department) FROM plc_clean
  WHERE department IS NOT NULL AND department <> ''
  UNION
  SELECT DISTINCT 'faculty', upper(department) FROM rev_clean
  WHERE department IS NOT NULL AND department <> ''
)"""

DEPARTMENT_LIST = _with(_ALL_CLEAN, _DEPARTMENTS + """
SELECT dataset, department FROM dl""")

KNOWN_DEPARTMENTS = _with(_ALL_CLEAN, _DEPARTMENTS + """
SELECT DISTINCT department FROM dl""")

_BREAKDOWNS = f"""
, m AS (SELECT department, {_r('avg(marks)', 2)} AS v FROM exam_clean
        WHERE department IS NOT NULL AND department <> '' GROUP BY department),
r AS (SELECT department, {_r('sum(placed) / count(*)', 3)} AS v FROM plc_clean
      WHERE department IS NOT NULL AND department <> '' GROUP BY department),
p AS (SELECT department, {_r('avg(package_lpa)', 2)} AS v FROM plc_clean
      WHERE placed = 1 AND department IS NOT NULL AND department <> '' GROUP BY department),
t AS (SELECT department, {_r('avg(rating)', 2)} AS v FROM rev_clean
      WHERE department IS NOT NULL AND department <> '' GROUP BY department)"""

DEPARTMENT_SCORECARD = _with(_ALL_CLEAN, _BREAKDOWNS + """
, d AS (SELECT department FROM m UNION SELECT department FROM r UNION SELECT department FROM p
        UNION SELECT department FROM t)
SELECT d.department, m.v AS avg_mark, r.v AS placement_rate, p.v AS avg_package,
       t.v AS avg_rating
FROM d LEFT JOIN m USING (department) LEFT JOIN r USING (department)
       LEFT JOIN p USING (department) LEFT JOIN t USING (department)""")

DEPARTMENT_VS_OVERALL = _with(_ALL_CLEAN, _BREAKDOWNS + f"""
, o AS (
  SELECT (SELECT {_r('avg(marks)', 2)} FROM exam_clean HAVING count(*) > 0) AS mark,
         (SELECT {_r('sum(placed) / count(*)', 3)} FROM plc_clean HAVING count(*) > 0) AS rate,
         (SELECT coalesce({_r('avg(CASE WHEN placed = 1 THEN package_lpa END)', 2)}, 0.0)
          FROM plc_clean HAVING count(*) > 0) AS pkg,
         (SELECT {_r('avg(rating)', 2)} FROM rev_clean HAVING count(*) > 0) AS rating
)
SELECT 'avg_mark' AS metric, department, v AS value, (SELECT mark FROM o) AS overall FROM m
UNION ALL SELECT 'placement_rate', department, v, (SELECT rate FROM o) FROM r
UNION ALL SELECT 'avg_package', department, v, (SELECT pkg FROM o) FROM p
UNION ALL SELECT 'avg_rating', department, v, (SELECT rating FROM o) FROM t""")

LOAD_SHAPE_REPORT = _with(_ALL_CLEAN, """
SELECT 'exam' AS dataset, CAST((SELECT count(*) FROM exam_results) AS BIGINT) AS n_rows,
       CAST(8 AS INTEGER) AS n_cols, CAST((SELECT count(*) FROM exam_clean) AS BIGINT) AS n_clean,
       CAST((SELECT count(*) FROM exam_results) - (SELECT count(*) FROM exam_clean) AS BIGINT)
         AS n_dropped
UNION ALL
SELECT 'placement', (SELECT count(*) FROM placements), 12, (SELECT count(*) FROM plc_clean),
       (SELECT count(*) FROM placements) - (SELECT count(*) FROM plc_clean)
UNION ALL
SELECT 'faculty', (SELECT count(*) FROM faculty_reviews), 12, (SELECT count(*) FROM rev_clean),
       (SELECT count(*) FROM faculty_reviews) - (SELECT count(*) FROM rev_clean)""")

REPEATED_ROW_AUDIT = """
SELECT 'exam_results' AS table_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM exam_results)) AS BIGINT) AS n_distinct,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM exam_results)) AS BIGINT)
         AS n_repeated
FROM exam_results
UNION ALL
SELECT 'placements', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM placements)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM placements))
FROM placements
UNION ALL
SELECT 'faculty_reviews', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM faculty_reviews)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM faculty_reviews))
FROM faculty_reviews"""

# Questions --------------------------------------------------------------------

_TOP = "top" + _WS + "+"

CLASSIFY_QUESTIONS = f"""
WITH q AS (
  SELECT question_id, lower(question) AS low FROM questions
  WHERE question IS NOT NULL AND {_strip('question')} <> ''
),
t AS (
  SELECT question_id, regexp_replace(low, '{_TOP}[0-9]+', 'top', 'g') AS txt,
         regexp_matches(low, '{_TOP}[0-9]+') AS has_n,
         TRY_CAST(regexp_extract(low, '{_TOP}([0-9]+)', 1) AS INTEGER) AS first_n
  FROM q
),
c AS (
  SELECT question_id, has_n, first_n,
    CASE WHEN contains(txt, 'placement rate') THEN 'placement_rate'
         WHEN contains(txt, 'average package') OR contains(txt, 'avg package')
              OR contains(txt, 'average salary') THEN 'avg_package'
         WHEN contains(txt, 'top companies') OR contains(txt, 'recruiters') THEN 'top_companies'
         WHEN contains(txt, 'top skills') OR contains(txt, 'demand skills') THEN 'top_skills'
    END AS p,
    CASE WHEN contains(txt, 'average mark') OR contains(txt, 'avg mark') THEN 'avg_mark'
         WHEN contains(txt, 'top subject') THEN 'top_subjects'
    END AS e,
    CASE WHEN (contains(txt, 'average rating') OR contains(txt, 'avg rating'))
              AND (contains(txt, 'faculty') OR contains(txt, 'teaching')) THEN 'avg_rating'
         WHEN contains(txt, 'top faculty') THEN 'top_faculty'
         WHEN contains(txt, 'top course') THEN 'top_courses'
    END AS f
  FROM t
)
SELECT question_id, 'placement' AS domain, p AS intent,
       CAST(CASE WHEN p IN ('top_companies', 'top_skills')
                 THEN CASE WHEN has_n THEN first_n ELSE 5 END END AS INTEGER) AS n
FROM c WHERE p IS NOT NULL
UNION ALL
SELECT question_id, 'exam', e,
       CASE WHEN e = 'top_subjects' THEN CASE WHEN has_n THEN first_n ELSE 3 END END
FROM c WHERE e IS NOT NULL
UNION ALL
SELECT question_id, 'faculty', f,
       CASE WHEN f IN ('top_faculty', 'top_courses')
            THEN CASE WHEN has_n THEN first_n ELSE 3 END END
FROM c WHERE f IS NOT NULL"""

# Highlights -------------------------------------------------------------------


def _fact(fact: str, sql: str, key: str | None, value: str, rank: str | None = None,
          where: str | None = None) -> str:
    k = f"CAST({key} AS VARCHAR)" if key else "CAST(NULL AS VARCHAR)"
    r = f"CAST({rank} AS INTEGER)" if rank else "CAST(NULL AS INTEGER)"
    w = f" WHERE {where}" if where else ""
    return (f"SELECT '{fact}' AS fact, {k} AS key, CAST({value} AS DOUBLE) AS value, {r} AS rank "
            f"FROM ({sql}){w}")


EXAM_HIGHLIGHTS = "\nUNION ALL\n".join([
    _fact("avg_mark", EXAM_OVERALL_AVG_MARK, None, "avg_mark"),
    _fact("grade_count", EXAM_GRADE_DISTRIBUTION, "grade", "n"),
    _fact("exam_type_avg", EXAM_MARKS_BY_EXAM_TYPE, "exam_category", "avg_mark"),
    _fact("year_avg", EXAM_MARKS_BY_YEAR, "year", "avg_mark"),
    _fact("department_avg", EXAM_MARKS_BY_DEPARTMENT, "department", "avg_mark"),
    _fact("modal_grade", EXAM_MODAL_GRADE, "grade", "n"),
    _fact("best_department", EXAM_DEPARTMENT_EXTREMES, "best_department", "best_avg_mark"),
    _fact("worst_department", EXAM_DEPARTMENT_EXTREMES, "worst_department", "worst_avg_mark"),
    _fact("top_subject", EXAM_TOP_SUBJECTS, "subject", "avg_mark", "rank", "rank <= 3"),
])

PLACEMENT_HIGHLIGHTS = "\nUNION ALL\n".join([
    _fact("placement_rate", PLACEMENT_OVERALL_RATE, None, "rtrim(rate_text, '%')"),
    _fact("avg_package", PLACEMENT_OVERALL_AVG_PACKAGE, None, "avg_package"),
    _fact("department_rate", PLACEMENT_RATE_BY_DEPARTMENT, "department", "rate"),
    _fact("department_package", PACKAGE_BY_DEPARTMENT, "department", "avg_package"),
    _fact("cgpa_band_count", CGPA_DISTRIBUTION, "band", "n"),
    _fact("cgpa_by_status", CGPA_BY_PLACEMENT, "status", "avg_cgpa"),
    _fact("best_rate_department", PLACEMENT_DEPARTMENT_EXTREMES, "best_rate_department",
          "best_rate", where="best_rate_department IS NOT NULL"),
    _fact("best_package_department", PLACEMENT_DEPARTMENT_EXTREMES, "best_package_department",
          "best_package", where="best_package_department IS NOT NULL"),
    _fact("top_company", TOP_COMPANIES, "company", "n", "rank", "rank <= 3"),
    _fact("top_skill", TOP_SKILLS, "skill", "n", "rank", "rank <= 3"),
])

FACULTY_HIGHLIGHTS = "\nUNION ALL\n".join([
    _fact("avg_rating", REVIEW_OVERALL_AVG_RATING, None, "avg_rating"),
    _fact("rating_count", RATING_DISTRIBUTION, "rating_bucket", "n"),
    _fact("modal_rating", MODAL_RATING, "rating_bucket", "n"),
    _fact("department_rating", RATING_BY_DEPARTMENT, "department", "avg_rating"),
    _fact("study_year_rating", RATING_BY_STUDY_YEAR, "study_year", "avg_rating"),
    _fact("best_department", REVIEW_DEPARTMENT_EXTREMES, "best_department", "best_avg_rating"),
    _fact("worst_department", REVIEW_DEPARTMENT_EXTREMES, "worst_department",
          "worst_avg_rating"),
    _fact("top_faculty", TOP_FACULTY, "faculty", "avg_rating", "rank", "rank <= 3"),
    _fact("top_course", TOP_COURSES, "course", "avg_rating", "rank", "rank <= 3"),
])

# Query name -> reference SQL.
METRIC_SQL = {
    "exam_overall_avg_mark": EXAM_OVERALL_AVG_MARK,
    "exam_marks_by_department": EXAM_MARKS_BY_DEPARTMENT,
    "exam_grade_distribution": EXAM_GRADE_DISTRIBUTION,
    "exam_marks_by_exam_type": EXAM_MARKS_BY_EXAM_TYPE,
    "exam_marks_by_year": EXAM_MARKS_BY_YEAR,
    "exam_pass_rate": EXAM_PASS_RATE,
    "exam_pass_rate_by_department": EXAM_PASS_RATE_BY_DEPARTMENT,
    "exam_modal_grade": EXAM_MODAL_GRADE,
    "exam_top_subjects": EXAM_TOP_SUBJECTS,
    "exam_marks_by_subject": EXAM_MARKS_BY_SUBJECT,
    "exam_department_extremes": EXAM_DEPARTMENT_EXTREMES,
    "exam_type_audit": EXAM_TYPE_AUDIT,
    "exam_year_trend": EXAM_YEAR_TREND,
    "placement_overall_rate": PLACEMENT_OVERALL_RATE,
    "placement_overall_avg_package": PLACEMENT_OVERALL_AVG_PACKAGE,
    "placement_rate_by_department": PLACEMENT_RATE_BY_DEPARTMENT,
    "package_by_department": PACKAGE_BY_DEPARTMENT,
    "cgpa_distribution": CGPA_DISTRIBUTION,
    "cgpa_by_placement": CGPA_BY_PLACEMENT,
    "cgpa_extent": CGPA_EXTENT,
    "cgpa_package_points": CGPA_PACKAGE_POINTS,
    "cgpa_package_correlation": CGPA_PACKAGE_CORRELATION,
    "student_outcomes": STUDENT_OUTCOMES,
    "company_counts": COMPANY_COUNTS,
    "skill_counts": SKILL_COUNTS,
    "top_companies": TOP_COMPANIES,
    "top_skills": TOP_SKILLS,
    "gender_placement": GENDER_PLACEMENT,
    "placement_department_extremes": PLACEMENT_DEPARTMENT_EXTREMES,
    "placement_label_audit": PLACEMENT_LABEL_AUDIT,
    "placement_rate_all_rows": PLACEMENT_RATE_ALL_ROWS,
    "review_overall_avg_rating": REVIEW_OVERALL_AVG_RATING,
    "rating_distribution": RATING_DISTRIBUTION,
    "modal_rating": MODAL_RATING,
    "rating_by_department": RATING_BY_DEPARTMENT,
    "rating_by_semester": RATING_BY_SEMESTER,
    "rating_by_study_year": RATING_BY_STUDY_YEAR,
    "study_year_trend": STUDY_YEAR_TREND,
    "rating_by_faculty": RATING_BY_FACULTY,
    "rating_by_course": RATING_BY_COURSE,
    "top_faculty": TOP_FACULTY,
    "top_courses": TOP_COURSES,
    "review_department_extremes": REVIEW_DEPARTMENT_EXTREMES,
    "dropped_review_audit": DROPPED_REVIEW_AUDIT,
    "department_list": DEPARTMENT_LIST,
    "known_departments": KNOWN_DEPARTMENTS,
    "department_scorecard": DEPARTMENT_SCORECARD,
    "department_vs_overall": DEPARTMENT_VS_OVERALL,
    "load_shape_report": LOAD_SHAPE_REPORT,
    "repeated_row_audit": REPEATED_ROW_AUDIT,
    "classify_questions": CLASSIFY_QUESTIONS,
    "exam_highlights": EXAM_HIGHLIGHTS,
    "placement_highlights": PLACEMENT_HIGHLIGHTS,
    "faculty_highlights": FACULTY_HIGHLIGHTS,
}
