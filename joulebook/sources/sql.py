"""DuckDB reference queries for the CSV scans. The tests compare the Spark output against them."""

from joulebook.functions.csv_cells import NULL_TOKENS
from joulebook.functions.expressions import quoted
from joulebook.model import EDUCATION_FEED, ENERGY_FEED, FEEDS, Feed

_LOADED = ", ".join(
    f"('{feed.name}', '{name}', '{dtype}', {name in feed.required_columns}, {name in feed.required_values})"
    for feed in FEEDS
    for name, dtype in feed.columns.items()
)


def _typed_records(feed: Feed) -> str:
    select_list = ", ".join(
        f"max({'cell' if dtype == 'string' else 'number'}) FILTER (column_name = '{name}')::{dtype} AS {name}"
        for name, dtype in feed.columns.items()
    )
    return f"SELECT file_id, record_no, {select_list} FROM loaded_cell WHERE feed = '{feed.name}' GROUP BY ALL"


_PARSED_FILES = rf"""
loaded_column(feed, column_name, kind, needs_column, needs_value) AS (VALUES {_LOADED}),
raw_line AS (
    SELECT file_id, feed, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (SELECT *, regexp_split_to_array(regexp_replace(csv_text, '^\x{{FEFF}}', ''), '\r?\n') AS lines
          FROM known_file)
),
csv_line AS (
    SELECT file_id, feed, row_number() OVER (PARTITION BY file_id ORDER BY line_no) - 1 AS record_no,
           list_transform(
               regexp_extract_all(',' || line, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1),
               lambda raw: CASE WHEN raw LIKE '"%'
                   THEN replace(regexp_extract(raw, '^"((?:[^"]|"")*)', 1), '""', '"')
                        || regexp_replace(raw, '^"(?:[^"]|"")*"?', '')
                   ELSE raw END
           ) AS cells
    FROM raw_line WHERE NOT regexp_full_match(line, ' *')
),
header AS (
    SELECT f.file_id, f.feed, f.received_at, coalesce(l.cells, []) AS names
    FROM known_file f LEFT JOIN csv_line l ON l.file_id = f.file_id AND l.record_no = 0
),
loaded_cell AS (
    SELECT *, CASE
        WHEN kind = 'int' AND regexp_full_match(cell, ' *[+-]?[0-9]+ *') THEN try_cast(cell AS int)
        WHEN kind = 'double' AND regexp_full_match(cell, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
             AND abs(try_cast(cell AS double)) < 1e15 THEN try_cast(cell AS double)
    END AS number
    FROM (
        SELECT file_id, feed, record_no, column_name, kind, needs_value,
               list_position(names, column_name) AS place,
               CASE WHEN cells[place] NOT IN ({quoted(NULL_TOKENS)}) THEN cells[place] END AS cell
        FROM csv_line JOIN header USING (file_id, feed) JOIN loaded_column USING (feed)
        WHERE record_no > 0
    )
),
bad_cell AS (SELECT * FROM loaded_cell WHERE kind != 'string' AND cell IS NOT NULL AND number IS NULL),
verdict AS (
    SELECT *, absent_columns + long_records + missing_values + bad_numbers = 0 AS sound
    FROM (
        SELECT file_id, feed, received_at,
            (SELECT count(*) FROM csv_line l WHERE l.file_id = h.file_id AND record_no > 0) AS records,
            (SELECT count(*) FROM loaded_column c
             WHERE c.feed = h.feed AND needs_column AND NOT list_contains(names, column_name)) AS absent_columns,
            (SELECT count(*) FROM csv_line l
             WHERE l.file_id = h.file_id AND len(cells) > len(names)) AS long_records,
            (SELECT count(*) FROM loaded_cell c
             WHERE c.file_id = h.file_id AND needs_value AND place > 0 AND cell IS NULL) AS missing_values,
            (SELECT count(*) FROM bad_cell c WHERE c.file_id = h.file_id) AS bad_numbers
        FROM header h
    )
),
energy_record AS ({_typed_records(ENERGY_FEED)}),
education_record AS ({_typed_records(EDUCATION_FEED)}),
sound_energy AS (SELECT * FROM energy_record WHERE file_id IN (SELECT file_id FROM verdict WHERE sound)),
sound_education AS (SELECT * FROM education_record WHERE file_id IN (SELECT file_id FROM verdict WHERE sound)),
sound_record AS (
    SELECT 'energy' AS feed, file_id, country, year FROM sound_energy
    UNION ALL SELECT 'education', file_id, country, year FROM sound_education
)"""

CSV_TABLES = f"known_file AS (SELECT * FROM csv_files WHERE feed IN ('energy', 'education')), {_PARSED_FILES}"

# The same CTEs over the union of the inbox and the bulk files.
ALL_CSV_TABLES = f"""
known_file AS (
    FROM (
        SELECT 'file ' || file_id AS file_id, feed, received_at, csv_text FROM csv_files
        UNION ALL
        SELECT feed || bulk_id, feed, NULL, string_agg(piece, '' ORDER BY piece_id) FROM bulk_csv GROUP BY feed, bulk_id
    ) WHERE feed IN ('energy', 'education')
), {_PARSED_FILES}"""

ENERGY_CSV_RECORDS = f"WITH {CSV_TABLES} SELECT * FROM energy_record"

EDUCATION_CSV_RECORDS = f"WITH {CSV_TABLES} SELECT * FROM education_record"
