"""DuckDB reference queries for the ingestion jobs."""

from pannier.plans.shared_sql import (
    ALL_LINES,
    HAS_KEYS,
    LINE_COLUMNS_SQL,
    kept,
    valid_lines_sql,
)


def _parse_utc_sql(column: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?"
    local_ts = (
        rf"try_cast(regexp_replace({column}, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)"
    )
    minutes = f"try_cast({column}[-5:-4] AS INT) * 60 + try_cast({column}[-2:] AS INT)"
    offset = f"CASE {column}[-6] WHEN '+' THEN {minutes} WHEN '-' THEN -({minutes}) ELSE 0 END"
    return f"CASE WHEN regexp_full_match({column}, '{pattern}') AND {column} >= '0001' THEN {local_ts} - to_minutes({offset}) END"


# After splitting a file on quotes, every other segment is unquoted. Replace the commas and line breaks
# in those segments with Unicode private-use characters, then split on these to get fields and records.
_RECORDS = f"""(
    WITH marked AS (
        SELECT file_name, arrived_at, array_to_string(list_transform(
            string_split(regexp_replace(csv_text, '^' || chr(65279), ''), '"'),
            lambda part, i: CASE WHEN i % 2 = 0 THEN part
                ELSE replace(regexp_replace(part, '\\r?\\n', chr(57345), 'g'), ',', chr(57344)) END
        ), '"') AS text
        FROM export_files
    ), cut AS (
        SELECT *, list_filter(string_split(text, chr(57345)), lambda line: line <> '') AS texts, list_transform(
            texts,
            lambda line: list_transform(
                string_split(line, chr(57344)),
                lambda field: nullif(CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
            )
        ) AS lines
        FROM marked
    ), records AS (
        SELECT file_name, arrived_at, lines[1] AS header, unnest(lines[2:]) AS fields,
               replace(unnest(texts[2:]), chr(57344), ',') AS record
        FROM cut
    ), bound AS (
        SELECT *, fields[list_position(header, 'basketId.objectId')] AS basket_key,
               fields[list_position(header, 'owner.objectId')] AS owner_key,
               fields[list_position(header, 'product')] AS product,
               fields[list_position(header, 'selected')] AS flag,
               fields[list_position(header, 'createdAt')] AS created,
               fields[list_position(header, 'updatedAt')] AS updated
        FROM records
    )
    SELECT *, CASE lower(flag) WHEN 'true' THEN true WHEN 'false' THEN false END AS selected,
           {_parse_utc_sql("created")} AS created_at, {_parse_utc_sql("updated")} AS updated_at,
           CASE WHEN NOT list_has_all(
                    header, ['basketId.objectId', 'owner.objectId', 'product', 'selected', 'createdAt', 'updatedAt']
                ) THEN 'missing_column'
                WHEN len(fields) <> len(header) THEN 'field_count'
                WHEN NOT {HAS_KEYS} THEN 'null_key'
                WHEN created IS NOT NULL AND created_at IS NULL THEN 'bad_time'
                WHEN updated IS NOT NULL AND updated_at IS NULL THEN 'bad_time'
                ELSE 'accepted' END AS outcome
    FROM bound)"""

ACCEPTED = f"(SELECT * FROM {_RECORDS} WHERE outcome = 'accepted')"

INGEST_EXPORT = f"SELECT file_name, {LINE_COLUMNS_SQL} FROM {ACCEPTED}"

REJECTED_RECORDS = f"SELECT file_name, outcome AS reason, record FROM {_RECORDS} WHERE outcome <> 'accepted'"

AUDIT_EXPORT_FILES = f"""
    WITH files AS (
        SELECT file_name, first(file_name) OVER (PARTITION BY csv_text ORDER BY arrived_at, file_name) AS original
        FROM export_files
    )
    SELECT file_name, count(outcome) AS n_records,
           count(*) FILTER (outcome = 'missing_column') AS n_missing_column,
           count(*) FILTER (outcome = 'field_count') AS n_field_count,
           count(*) FILTER (outcome = 'null_key') AS n_null_key,
           count(*) FILTER (outcome = 'bad_time') AS n_bad_time,
           count(*) FILTER (outcome = 'accepted') AS n_accepted,
           nullif(original, file_name) AS copy_of
    FROM files LEFT JOIN {_RECORDS} USING (file_name)
    GROUP BY file_name, original"""

_LINES_WITH_COUNTS = f"(SELECT *, count(*) OVER (PARTITION BY basket_key, product) AS n_lines FROM {valid_lines_sql('basket_lines')})"

DEDUP_PREFER_SELECTED = (
    f"SELECT {LINE_COLUMNS_SQL}, n_lines FROM {kept(_LINES_WITH_COUNTS)}"
)

MERGE_LINE_FEED = f"""
    SELECT merged.*, CASE WHEN start.owner_key IS NULL THEN 'inserted'
                          WHEN start IS DISTINCT FROM merged THEN 'updated' ELSE 'unchanged' END AS change
    FROM {kept(ALL_LINES)} merged
    LEFT JOIN {kept("basket_lines")} start ON start.basket_key = merged.basket_key AND start.product = merged.product"""
