"""DuckDB SQL equivalents of the CSV ingestion jobs."""

from skyledger.plans.treatments_sql import parse_date_sql
from skyledger.schema import EXPORT_HEADER, RECORD_TYPES

_FIELD = '"(?:[^"]|"")*"|[^",]*'
_INTEGER = "'[+-]?[0-9]+'"
_DECIMAL = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"

SPLIT_LINES = f"""
split_lines AS (
    SELECT *, CASE WHEN regexp_full_match(line_text, '({_FIELD})(,({_FIELD}))*') THEN [
                  CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END
                  FOR field IN regexp_extract_all(',' || line_text, ',({_FIELD})', 1)] END AS fields
    FROM flight_csv)"""

_CONVERSIONS = {
    "string": "nullif(@, '')",
    "date": parse_date_sql("@"),
    "int": f"CASE WHEN regexp_full_match(trim(@, ' '), {_INTEGER}) THEN try_cast(@ AS INT) END",
    "double": f"""CASE WHEN regexp_full_match(trim(@, ' '), {_DECIMAL}) AND isfinite(try_cast(@ AS DOUBLE))
                       THEN try_cast(@ AS DOUBLE) END""",
}
TYPED_FIELDS = ", ".join(
    _CONVERSIONS[data_type].replace("@", f"fields[{position}]") + f" AS {name}"
    for position, (name, data_type) in enumerate(RECORD_TYPES.items(), 1)
)

IMPORT_FLIGHTS_CSV = f"""
WITH {SPLIT_LINES}
SELECT {TYPED_FIELDS} FROM split_lines WHERE line_no > 1 AND len(fields) = 21"""

CSV_REJECTED_LINES = f"""
WITH {SPLIT_LINES}
SELECT file_id, line_no,
       CASE WHEN line_no = 1 THEN 'unexpected_header'
            WHEN trim(line_text, ' ') = '' THEN 'blank'
            WHEN fields IS NULL THEN 'bad_quoting'
            WHEN len(fields) < 21 THEN 'too_few_fields'
            ELSE 'too_many_fields' END AS reason,
       CASE WHEN reason LIKE 'too%' THEN len(fields)::INT END AS field_count,
       line_text
FROM split_lines
WHERE CASE WHEN line_no = 1 THEN line_text <> '{EXPORT_HEADER}' ELSE len(fields) IS DISTINCT FROM 21 END"""

CSV_HEADER_DIFFERENCES = f"""
WITH {SPLIT_LINES},
places AS (SELECT *, unnest(generate_series(1, greatest(21, len(fields)))) AS place FROM split_lines WHERE line_no = 1)
SELECT file_id, place::INT AS field_no, string_split('{EXPORT_HEADER}', ',')[place] AS expected_name,
       fields[place] AS found_name
FROM places WHERE expected_name IS DISTINCT FROM found_name"""

GUESS_CSV_SCHEMA = f"""
WITH {SPLIT_LINES},
cells AS (
    SELECT file_id, line_no, line_text, len(fields) AS width, unnest(fields) AS field,
           generate_subscripts(fields, 1)::INT AS field_no
    FROM split_lines),
names AS (SELECT file_id, width, field_no, field AS column_name FROM cells WHERE line_no = 1 AND line_text <> ''),
found AS (SELECT file_id, width, field_no, line_no, nullif(trim(field, ' '), '') AS v FROM cells WHERE line_no > 1)
SELECT file_id, field_no, column_name,
       CASE WHEN bool_and(regexp_full_match(v, {_INTEGER})) THEN 'integer'
            WHEN bool_and(regexp_full_match(v, {_DECIMAL})) THEN 'double'
            WHEN count(v) > 0 AND count({parse_date_sql("v")}) = count(v) THEN 'date'
            ELSE 'string' END AS guessed_type,
       count(v) AS present_count, count(line_no) - count(v) AS missing_count
FROM names LEFT JOIN found USING (file_id, width, field_no)
GROUP BY ALL"""
