"""DuckDB subqueries and expressions shared by the ``*_sql`` modules.

The SQL is written for clarity rather than scale: it uses simple window functions, self-joins and recursive CTEs
instead of the library's more complex implementations, so it serves as an independent check.
"""

from snapshot_lake.functions.text import NULL_MARKERS

IS_ALLOWED_CLASS = "tipo IN ('ON', 'PN', 'PNA', 'PNB', 'UNT')"

SNAPSHOT_DATE = """
    (CASE WHEN regexp_full_match(dt_particao, '[0-9]{8}') AND dt_particao >= '0001'
          THEN try_strptime(dt_particao, '%Y%m%d')::DATE END)
"""

QUANTITY = """
    (CASE WHEN regexp_full_match(replace(qtde_teorica, '.', ''), ' *[+-]?[0-9]+ *')
          THEN try_cast(replace(qtde_teorica, '.', '') AS BIGINT) END)
"""

AGE = f"(DATE '2025-07-31' - {SNAPSHOT_DATE})::INTEGER"

RAW_COLUMNS = "indice, dt_particao, codigo, acao, tipo, qtde_teorica, part_percent"

REFINED_COLUMNS = f"""
    indice, dt_particao, codigo, acao, tipo, {QUANTITY} AS qtde_teorica, part_percent, {AGE} AS dias_desde_pregao
"""

REFINED_RAW = f"(SELECT {REFINED_COLUMNS} FROM raw_holdings WHERE {IS_ALLOWED_CLASS})"

DATED_ROWS = (
    f"(SELECT *, {SNAPSHOT_DATE} AS day FROM raw_holdings WHERE day IS NOT NULL)"
)

HOLDINGS = f"""
    (SELECT indice, dt_particao, day, codigo, max(part_percent) AS weight, min(acao) AS acao,
            max({QUANTITY}) AS quantity
     FROM {DATED_ROWS} WHERE codigo IS NOT NULL GROUP BY ALL)
"""

LATEST_HOLDINGS = (
    f"(SELECT * FROM {HOLDINGS} QUALIFY day = max(day) OVER (PARTITION BY indice))"
)

LATEST_UPLOADS = "(SELECT * FROM raw_reuploads QUALIFY upload_id = max(upload_id) OVER (PARTITION BY object_key))"

CORRECTED_RAW = f"""
    (SELECT * FROM raw_holdings WHERE object_key NOT IN (SELECT object_key FROM raw_reuploads)
     UNION ALL SELECT * FROM {LATEST_UPLOADS})
"""

IS_UNFINISHED = "(path LIKE '%.crdownload' OR path LIKE '%.tmp' OR path LIKE '%.part')"

FINISHED_FILES = f"""
    (SELECT *, array_to_string([chr(('0x' || byte)::INTEGER) FOR byte IN regexp_extract_all(hex(content), '..')], '')
               AS latin1
     FROM downloads WHERE size_bytes > 0 AND NOT {IS_UNFINISHED})
"""

LINES = f"""
    (SELECT path, indice, snapshot_date, modified_at, len(lines) AS line_count,
            generate_subscripts(lines, 1)::INTEGER AS line_no, unnest(lines) AS line_text
     FROM (SELECT *, CASE WHEN parts[-1] = '' THEN parts[:-2] ELSE parts END AS lines
           FROM (SELECT *, string_split_regex(latin1, '\\r\\n|\\n|\\r') AS parts FROM {FINISHED_FILES})))
"""

_NULL_MARKERS_SQL = ", ".join(f"'{marker}'" for marker in NULL_MARKERS)


def split_fields_sql(line: str) -> str:
    """Return SQL that splits a line into a list of unquoted fields, converting null markers to NULL."""
    return f"""
        [CASE WHEN value NOT IN ({_NULL_MARKERS_SQL}) THEN value END FOR value IN
         [CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END FOR field IN
          regexp_extract_all({line} || ';', '("(?:[^"]|"")*"|[^;]*);', 1)]]
    """


RECORDS = f"""
    (SELECT path, indice, snapshot_date, modified_at, line_no, fields[1] AS codigo, fields[2] AS acao,
            fields[3] AS tipo, fields[4] AS qtde_teorica, fields[5] AS part_percent
     FROM (SELECT *, {split_fields_sql("line_text")} AS fields
           FROM {LINES} WHERE line_no > 2 AND line_no <= line_count - 2 AND line_text <> ''))
"""

IS_PLAIN_DECIMAL = "regexp_full_match(part_percent, '[+-]?[0-9]+([.,][0-9]+)?')"

WEIGHT = (
    f"(CASE WHEN {IS_PLAIN_DECIMAL} THEN replace(part_percent, ',', '.')::DOUBLE END)"
)

PREFIX_CLASS = "nullif(regexp_extract(tipo, '^(ON|PN|UNT)', 1), '')"


def latest_valid_records_sql(file_filter: str = "true") -> str:
    """Return SQL for the records of each snapshot's latest valid download among files matching ``file_filter``."""
    return f"""
        (SELECT *, strftime(snapshot_date, '%Y%m%d') AS dt_particao
         FROM (SELECT * FROM {RECORDS} WHERE {file_filter}
               QUALIFY count(*) FILTER (NOT {IS_PLAIN_DECIMAL}) OVER (PARTITION BY path) = 0)
         QUALIFY rank() OVER (PARTITION BY indice, snapshot_date ORDER BY modified_at DESC, path DESC) = 1)
    """


def stored_snapshots_sql(file_filter: str = "true") -> str:
    return f"""
        SELECT indice, dt_particao, path, count(*) AS row_count, sum({WEIGHT}) AS weight_sum
        FROM {latest_valid_records_sql(file_filter)} GROUP BY ALL
    """


def record_key_sql(record_index: str) -> str:
    """Return SQL that extracts the S3 object key from the record at ``record_index`` in a notification body."""
    json_path = f"'$.Records[' || {record_index} || '].s3.object.key'"
    return f"""
        (CASE WHEN json_valid(body) THEN
              CASE WHEN json_type(body, {json_path}) = 'VARCHAR'
                   THEN replace(json_extract_string(body, {json_path}), '%3D', '=') END END)
    """


TRIGGERS_REFINE = "coalesce(starts_with(object_key, 'raw/') AND ends_with(object_key, '.parquet'), false)"

KEYED_EVENTS = f"(SELECT event_id, received_at, {record_key_sql('0')} AS object_key FROM arrival_events)"


def utc_date_sql(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))::DATE"
