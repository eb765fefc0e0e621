"""DuckDB SQL equivalents of the queries in ``meter_intake``."""

from gridtide.plans.inputs_sql import CSV_LINES, READINGS, parse_number_sql

METER_CSV_PARSE = f"""
WITH {CSV_LINES}
SELECT file_name, line_no::INT AS line_no, split_part(file_name, '.', 1) AS file_stem,
       meter_id, tstp, kwh
FROM valid_lines"""

METER_CSV_AUDIT = f"""
WITH {CSV_LINES}
SELECT file_name, count(line_no) AS n_lines,
       count(*) FILTER (has_key AND kwh IS NOT NULL) AS n_valid,
       count(*) FILTER (has_key AND energy IN ('', 'Null')) AS n_null,
       n_lines - n_valid - n_null AS n_bad,
       CASE WHEN n_lines = 0 THEN 'empty' WHEN NOT has_columns THEN 'missing_columns'
            WHEN n_bad > 0 THEN 'skipped' ELSE 'loaded' END AS verdict
FROM (SELECT file_name, has_columns FROM files) LEFT JOIN lines USING (file_name)
GROUP BY file_name, has_columns"""

METER_READINGS_CLEAN = f"""
WITH {READINGS}
SELECT meter_id, tstp, kwh, count(*) OVER (PARTITION BY meter_id, tstp) AS n_copies,
       split_part(file_name, '.', 1) AS file_stem
FROM valid
QUALIFY row_number() OVER (PARTITION BY meter_id, tstp ORDER BY kwh DESC, file_name) = 1"""

READING_REJECT_REPORT = f"""
SELECT file_name, reason, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY file_name) AS share
FROM (
    SELECT file_name,
        CASE WHEN meter_id IS NULL THEN 'no_meter' WHEN tstp IS NULL THEN 'no_time'
             WHEN coalesce(trim(energy_kwh, ' '), '') IN ('', 'Null') THEN 'null_energy'
             WHEN {parse_number_sql("energy_kwh")} IS NULL THEN 'not_numeric' ELSE 'valid' END AS reason
    FROM meter_readings)
GROUP BY 1, 2"""

FIRST_FILES_LOAD = f"""
WITH {READINGS}
SELECT split_part(file_name, '.', 1) AS file_stem, meter_id, tstp, kwh FROM valid
WHERE file_name IN (SELECT DISTINCT file_name FROM meter_readings ORDER BY 1 LIMIT 20)"""

METERS_PER_FILE = """
SELECT file_name, count(DISTINCT meter_id) AS n_meters, count(*) AS n_rows
FROM meter_readings GROUP BY 1"""

DROP_BAD_METERS = f"""
WITH {READINGS},
bad AS (SELECT meter_id FROM meter_readings WHERE {parse_number_sql("energy_kwh")} IS NULL)
SELECT meter_id, tstp, kwh FROM valid ANTI JOIN bad USING (meter_id)"""

METER_DAY_LOOKUP = f"""
WITH {READINGS}
SELECT * FROM valid WHERE meter_id = 'MTR00000000' AND tstp::DATE = DATE '2021-06-15'"""
