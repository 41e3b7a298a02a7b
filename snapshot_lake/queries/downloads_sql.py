"""Reference DuckDB SQL for the queries in ``downloads``."""

from snapshot_lake.queries.common_sql import (
    FINISHED_FILES,
    LINES,
    IS_PLAIN_DECIMAL,
    PREFIX_CLASS,
    QUANTITY,
    RECORDS,
    IS_UNFINISHED,
    WEIGHT,
    split_fields_sql,
    stored_snapshots_sql,
    latest_valid_records_sql,
)

_CLASS_WORD = "regexp_extract(tipo, '^[^ \\t]*')"
_CLASSES = "('ON', 'PN', 'PNA', 'PNB', 'UNT')"
_SNAPSHOT_KEY = """
    'raw/dt_particao=' || strftime(snapshot_date, '%Y%m%d') || '/' || indice || '_'
    || strftime(snapshot_date, '%Y-%m-%d') || '.parquet'
"""

# Windows-1252 characters for bytes 0x80-0x9F. Undefined bytes map to an empty string.
_CP1252 = {
    byte: bytes([byte]).decode("cp1252", errors="ignore") for byte in range(0x80, 0xA0)
}
_CP1252_BYTES = " || ".join(
    f"chr({byte})" for byte, character in _CP1252.items() if character
)

LANDING_FILES = (
    f"SELECT path, indice, snapshot_date, modified_at, size_bytes FROM {FINISHED_FILES}"
)

NEW_FILES = f"""
    SELECT * FROM (
        SELECT path,
               CASE WHEN d.size_bytes IS NULL THEN 'gone'
                    WHEN d.size_bytes > 0 AND count(s.listed_at) = 0 THEN 'new'
                    WHEN d.size_bytes > 0
                         AND NOT bool_or(s.size_bytes = d.size_bytes AND s.modified_at = d.modified_at) THEN 'changed'
               END AS status,
               d.size_bytes, max(s.listed_at) AS last_listed_at
        FROM downloads d FULL JOIN seen_downloads s USING (path)
        WHERE NOT {IS_UNFINISHED} GROUP BY path, d.size_bytes)
    WHERE status IS NOT NULL
"""

DECODE_FILES = f"""
    SELECT path, charset, decoded, decoded <> latin1 AS garbled_by_default
    FROM (SELECT *, try(decode(content)) AS utf8,
                 CASE WHEN utf8 IS NOT NULL THEN 'utf-8'
                      WHEN regexp_matches(latin1, '[\\x81\\x8D\\x8F\\x90\\x9D]') THEN 'latin-1'
                      ELSE 'cp1252' END AS charset,
                 CASE charset WHEN 'utf-8' THEN utf8 WHEN 'latin-1' THEN latin1
                      ELSE translate(latin1, {_CP1252_BYTES}, '{"".join(_CP1252.values())}') END AS decoded
          FROM {FINISHED_FILES})
"""

PREVIEW_LINES = f"SELECT path, line_no, line_text FROM {LINES} WHERE line_no <= 5"

FRAMED_CSV_SCAN = f"SELECT path, line_no, codigo, acao, tipo, qtde_teorica, part_percent FROM {RECORDS}"

POSITIONAL_COLUMNS = f"""
    SELECT path, count(*) AS record_count, count(codigo) AS codigo_count, count(acao) AS acao_count,
           count(tipo) AS tipo_count, count(qtde_teorica) AS qtde_teorica_count,
           count(part_percent) AS part_percent_count
    FROM {RECORDS} GROUP BY path
"""

DECIMAL_COMMA = f"""
    SELECT part_percent AS weight_text, count(*) AS record_count, {WEIGHT} AS weight
    FROM {RECORDS} GROUP BY part_percent
"""

SHARE_CLASS = (
    f"SELECT path, line_no, tipo AS class_text, {PREFIX_CLASS} AS tipo FROM {RECORDS}"
)

SHARE_CLASS_MODES = f"""
    SELECT tipo AS class_text, {PREFIX_CLASS} AS prefix_class,
           CASE WHEN {_CLASS_WORD} IN {_CLASSES} THEN {_CLASS_WORD} END AS token_class, count(*) AS record_count
    FROM {RECORDS} GROUP BY tipo
"""

SNAPSHOT_KEY = f"""
    SELECT path, strftime(snapshot_date, '%Y%m%d') AS dt_particao, {_SNAPSHOT_KEY} AS snapshot_key FROM downloads
"""

UNEXPECTED_CLASSES = f"""
    SELECT {_CLASS_WORD} AS class_word, count(*) AS record_count, count(DISTINCT path) AS file_count,
           min(snapshot_date) AS first_date
    FROM {RECORDS} WHERE class_word NOT IN {_CLASSES} GROUP BY class_word
"""

REJECT_BAD_FILES = f"""
    WITH parsed AS (
        SELECT path, count(*) AS records, min(line_no) FILTER (NOT {IS_PLAIN_DECIMAL}) AS bad_line,
               arg_min(part_percent, line_no) FILTER (NOT {IS_PLAIN_DECIMAL}) AS bad_value
        FROM {RECORDS} GROUP BY path)
    SELECT path,
           CASE WHEN {IS_UNFINISHED} THEN 'unfinished' WHEN size_bytes = 0 THEN 'empty'
                WHEN records IS NULL THEN 'no_records' WHEN bad_line IS NOT NULL THEN 'bad_weight'
                WHEN path IN (SELECT path FROM {latest_valid_records_sql()}) THEN 'accepted' ELSE 'superseded' END AS status,
           CASE WHEN size_bytes > 0 AND NOT {IS_UNFINISHED} THEN coalesce(records, 0) END AS record_count,
           bad_line, bad_value
    FROM downloads LEFT JOIN parsed USING (path)
"""

INGEST_SNAPSHOTS = f"""
    SELECT {_SNAPSHOT_KEY} AS snapshot_key, indice, dt_particao, codigo, acao, {PREFIX_CLASS} AS tipo, qtde_teorica,
           {WEIGHT} AS part_percent
    FROM {latest_valid_records_sql()}
"""

INGEST_NEW_DOWNLOADS = stored_snapshots_sql(
    "path NOT IN (SELECT path FROM seen_downloads)"
)

LANDING_TO_REPORT = f"""
    SELECT indice, dt_particao, tipo, count(DISTINCT codigo) AS num_acoes
    FROM ({INGEST_SNAPSHOTS}) WHERE tipo IS NOT NULL GROUP BY ALL
"""

INGEST_DIAGNOSTICS = f"""
    SELECT path, first_lines,
           CASE WHEN is_bad IS NOT true THEN coalesce(records, 0) END AS row_count,
           CASE WHEN is_bad IS NOT true THEN 5 END AS column_count,
           CASE WHEN is_bad IS NOT true THEN coalesce(cleaned[:5], []) END AS first_rows
    FROM (SELECT path, list(line_text ORDER BY line_no)[:5] AS first_lines FROM {LINES} GROUP BY path)
    LEFT JOIN (SELECT path, count(*) AS records, bool_or(NOT {IS_PLAIN_DECIMAL}) AS is_bad,
                      list(struct_pack(codigo, acao, tipo := {PREFIX_CLASS}, qtde_teorica, part_percent := {WEIGHT})
                           ORDER BY line_no) AS cleaned
               FROM {RECORDS} GROUP BY path) USING (path)
"""

VERIFY_CONTROL_TOTALS = f"""
    WITH stated AS (
        SELECT path, {QUANTITY} AS stated_total
        FROM (SELECT path, {split_fields_sql("line_text")} AS fields, fields[4] AS qtde_teorica
              FROM {LINES} WHERE line_no = line_count - 1)
        WHERE fields[1] = 'Soma das quantidades'),
    actual AS (
        SELECT path, sum({QUANTITY}) AS total, count(*) AS records, count({QUANTITY}) AS numbers
        FROM {RECORDS} GROUP BY path)
    SELECT path, stated_total, coalesce(total, 0)::DECIMAL(38, 0) AS actual_total, coalesce(records, 0) AS record_count,
           coalesce(records - numbers, 0) AS unreadable_count,
           CASE WHEN stated_total IS NULL THEN 'no_total' WHEN stated_total = actual_total THEN 'matches'
                WHEN unreadable_count > 0 THEN 'unreadable' ELSE 'differs' END AS status
    FROM {FINISHED_FILES} LEFT JOIN stated USING (path) LEFT JOIN actual USING (path)
"""
