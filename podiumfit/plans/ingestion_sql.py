"""DuckDB reference queries for the jobs in :mod:`.ingestion`."""

from podiumfit.racing.results import RESULTS_COLUMN_MAPPING

_COLUMNS = list(RESULTS_COLUMN_MAPPING.values())
_CSV_LINE_PATTERN = ",".join(['("(?:[^"]|"")*"|[^",]*)'] * len(_COLUMNS))
_UNQUOTED_COLUMNS_SQL = ", ".join(
    f"""nullif(replace(if(f.{name} LIKE '"%', f.{name}[2:-2], f.{name}), '""', '"'), '') AS {name}"""
    for name in _COLUMNS
)

ACCEPTED_LINES_SQL = f"""
SELECT file_name, {_UNQUOTED_COLUMNS_SQL}
FROM (
    SELECT file_name, regexp_extract(line_text, '^{_CSV_LINE_PATTERN}$', {_COLUMNS}) AS f
    FROM result_csv_lines
    WHERE line_no <> 1 AND regexp_full_match(line_text, '{_CSV_LINE_PATTERN}') AND file_name IN (
        SELECT file_name FROM result_csv_lines
        WHERE line_no = 1
          AND lower(regexp_replace(line_text, '^' || chr(65279), '')) = lower('{",".join(RESULTS_COLUMN_MAPPING)}')
    )
)
"""

MERGED_RESULTS_SQL = f"""
SELECT *, NULL::BIGINT AS update_id FROM race_results WHERE result_id NOT IN (SELECT result_id FROM result_updates)
UNION ALL
SELECT {", ".join(_COLUMNS)}, update_id
FROM (SELECT DISTINCT ON (result_id) * FROM result_updates ORDER BY result_id, issued_at DESC, update_id DESC)
WHERE NOT withdrawn
"""

EXPORTED_RESULTS_SQL = f"""
SELECT {", ".join(_COLUMNS[:4])}, {", ".join(f"nullif({name}, '') AS {name}" for name in _COLUMNS[4:])}
FROM race_results
"""
