"""DuckDB reference SQL for the queries over manually entered marks."""

from tallyworks.plans.shared_sql import build_trim_expr

_VALIDATED_MARKS_CTE = rf"""
checked AS (
    SELECT *, {build_trim_expr("marks_text")} AS typed,
           regexp_full_match(typed, '[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity)', 'i') AS is_number,
           CASE WHEN is_number AND TRY_CAST(typed AS DOUBLE) BETWEEN 0 AND 100 THEN 'valid'
                WHEN is_number THEN 'out_of_range' ELSE 'not_a_number' END AS status,
           CASE WHEN status = 'valid' THEN abs(typed::DOUBLE) END AS marks
    FROM (SELECT DISTINCT * FROM mark_entries))"""

# `units` stores marks as fixed-point integers (scaled by 1e9), so sums and comparisons are exact.
_DEDUPLICATED_MARKS_CTES = f"""{_VALIDATED_MARKS_CTE},
valid AS (
    SELECT *, round(marks * 1e9)::HUGEINT AS units,
           row_number() OVER (PARTITION BY student_id ORDER BY entered_at, entry_id) AS turn
    FROM checked WHERE status = 'valid' AND subject IS NOT NULL),
kept AS (
    SELECT *, count(*) OVER pair AS entries, min(turn) OVER pair AS first_turn,
           min(uploaded_at) OVER pair AS first_upload
    FROM valid WINDOW pair AS (PARTITION BY student_id, subject) QUALIFY turn = max(turn) OVER pair),
students AS (
    SELECT student_id, count(*) AS subjects, sum(entries)::BIGINT AS entries, sum(units) AS total
    FROM kept GROUP BY student_id)"""


def _build_grade_expr(units_expr: str, count_expr: str = "1") -> str:
    return f"['F', 'F', 'F', 'F', 'F', 'D', 'C', 'B', 'A', 'A+', 'A+'][({units_expr} // ({count_expr} * 10000000000))::INT + 1]"


def _format_one_decimal(units_expr: str, count_expr: str = "1") -> str:
    divisor_expr = f"({count_expr} * 100000000)"
    return f"printf('%.1f', ((2 * {units_expr} + {divisor_expr} - 1 + {units_expr} // {divisor_expr} % 2) // (2 * {divisor_expr})) / 10)"


_SUBJECT_NO = "row_number() OVER (PARTITION BY student_id ORDER BY first_turn)::INT"

VALIDATE_MARKS = f"WITH {_VALIDATED_MARKS_CTE} SELECT entry_id, student_id, subject, marks_text, status, marks FROM checked"

SUBJECT_GRADES = f"""
WITH {_DEDUPLICATED_MARKS_CTES}
SELECT student_id, subject, {_SUBJECT_NO} AS subject_no, marks, {_build_grade_expr("units")} AS grade, entries FROM kept
"""

OVERALL_GRADES = f"""
WITH {_DEDUPLICATED_MARKS_CTES}
SELECT student_id, subjects, entries, total / subjects / 1e9 AS average, {_build_grade_expr("total", "subjects")} AS grade,
       total / entries / 1e9 AS average_by_entries, {_build_grade_expr("total", "entries")} AS grade_by_entries
FROM students
"""

STREAM_OVERALL_GRADES = (
    f"SELECT student_id, subjects, average, grade FROM ({OVERALL_GRADES})"
)

REPORT_CARDS = f"""
WITH {_DEDUPLICATED_MARKS_CTES}
SELECT student_id, {_SUBJECT_NO} AS line_no,
       subject || repeat(' ', 15 - length(subject)) || ': ' || lpad({_format_one_decimal("units")}, 5, ' ')
       || ' -> Grade ' || {_build_grade_expr("units")} AS line
FROM kept
UNION ALL SELECT student_id, (subjects + 1)::INT, 'Overall Average: ' || {_format_one_decimal("total", "entries")} FROM students
UNION ALL SELECT student_id, (subjects + 2)::INT, 'Overall Grade : ' || {_build_grade_expr("total", "entries")} FROM students
"""

GRADE_DISTRIBUTION = f"""
WITH {_DEDUPLICATED_MARKS_CTES},
cells AS (
    SELECT subject, count(*) AS cohort, unnest(['A+', 'A', 'B', 'C', 'D', 'F']) AS grade FROM kept GROUP BY subject)
SELECT subject, grade, count(marks) AS students, count(marks) / min(cohort) AS share, avg(marks) AS mean_marks
FROM cells LEFT JOIN (SELECT subject, marks, {_build_grade_expr("units")} AS grade FROM kept) USING (subject, grade)
GROUP BY subject, grade
"""

GRADEBOOK_UPSERT = f"""
WITH {_DEDUPLICATED_MARKS_CTES}
SELECT student_id, subject, entry_id, marks, {_build_grade_expr("units")} AS grade,
       CASE WHEN first_upload >= '2025-04-01' THEN 'inserted' WHEN uploaded_at >= '2025-04-01' THEN 'updated'
            ELSE 'kept' END AS change
FROM kept
"""
