"""DuckDB reference SQL for the ``checks`` queries."""

from snapshot_lake import schemas
from snapshot_lake.queries.common_sql import (
    DATED_ROWS,
    IS_ALLOWED_CLASS,
    KEYED_EVENTS,
    LATEST_UPLOADS,
    QUANTITY,
    SNAPSHOT_DATE,
    TRIGGERS_REFINE,
    record_key_sql,
    utc_date_sql,
)

_VISIBLE_PARQUET = (
    "ends_with(object_key, '.parquet') AND NOT regexp_matches(object_key, '(^|/)[_.]')"
)

SCHEMA_REPORT = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{field.name}' AS column_name, {ordinal} AS ordinal,
           '{field.dataType.simpleString()}' AS data_type, count(*) AS row_count,
           count(*) - count({field.name}) AS null_count, count(DISTINCT {field.name}) AS distinct_count
    FROM {table}
    """
    for table, schema in {
        "raw_holdings": schemas.RAW_HOLDINGS,
        "refined_history": schemas.REFINED_HOLDINGS,
    }.items()
    for ordinal, field in enumerate(schema, start=1)
)

RAW_FILE_SHAPES = """
    SELECT object_key, count(*) AS row_count, count(*) - count(codigo) AS null_tickers,
           count(*) - count(acao) AS null_names, count(*) - count(tipo) AS null_classes,
           count(*) - count(qtde_teorica) AS null_quantities, count(*) - count(part_percent) AS null_weights,
           list_sort(list_distinct(list(tipo))) AS classes
    FROM raw_holdings GROUP BY object_key
"""

SNAPSHOT_WEIGHT_CHECK = """
    SELECT indice, dt_particao, count(*) AS row_count, count(weight) AS weight_count, sum(weight)::DOUBLE AS weight_sum,
           coalesce(abs(sum(weight) - 100) * 2000 <= count(weight), false) AS balanced
    FROM (SELECT *, part_percent::VARCHAR::DECIMAL(21, 3) AS weight FROM raw_holdings) GROUP BY indice, dt_particao
"""

REPEATED_HOLDINGS = """
    SELECT indice, dt_particao, codigo, count(*) AS row_count,
           count(DISTINCT (acao, tipo, qtde_teorica, part_percent)) AS version_count,
           min(part_percent) AS min_weight, max(part_percent) AS max_weight
    FROM raw_holdings WHERE codigo IS NOT NULL GROUP BY ALL HAVING count(*) >= 2
"""

QUARANTINE_RAW_ROWS = f"""
    SELECT object_key, dt_particao, codigo, acao, tipo, qtde_teorica, part_percent,
           [reason FOR reason IN [
               CASE WHEN {SNAPSHOT_DATE} IS NULL THEN 'bad_date' END,
               CASE WHEN codigo IS NULL THEN 'no_ticker' END,
               CASE WHEN tipo IS NULL OR NOT {IS_ALLOWED_CLASS} THEN 'bad_class' END,
               CASE WHEN qtde_teorica IS NOT NULL AND {QUANTITY} IS NULL THEN 'bad_quantity' END
           ] IF reason IS NOT NULL] AS reasons
    FROM raw_holdings WHERE len(reasons) > 0
"""

STALE_SNAPSHOTS = f"""
    SELECT indice, dt_particao, lag(dt_particao) OVER timeline AS previous_dt, len(content) AS entry_count
    FROM (SELECT indice, dt_particao, list_sort(list(DISTINCT to_json((codigo, qtde_teorica, part_percent)))) AS content
          FROM {DATED_ROWS} GROUP BY ALL)
    WINDOW timeline AS (PARTITION BY indice ORDER BY dt_particao)
    QUALIFY content = lag(content) OVER timeline
"""

MISSING_SESSIONS = f"""
    WITH snapshots AS (SELECT DISTINCT indice, day FROM {DATED_ROWS}),
    spans AS (SELECT indice, min(day) AS first_day, max(day) AS last_day FROM snapshots GROUP BY indice),
    sessions AS (
        SELECT day, row_number() OVER (ORDER BY day) AS number
        FROM (SELECT day, count(*) AS present FROM snapshots GROUP BY day)
        WHERE 2 * present >= (SELECT count(*) FROM spans WHERE day BETWEEN first_day AND last_day)),
    missing AS (
        SELECT indice, day, number - row_number() OVER (PARTITION BY indice ORDER BY day) AS run
        FROM spans JOIN sessions ON day BETWEEN first_day AND last_day ANTI JOIN snapshots USING (indice, day))
    SELECT indice, min(day) AS first_missing, max(day) AS last_missing, count(*) AS session_count
    FROM missing GROUP BY indice, run
"""

LATE_UPLOADS = f"""
    WITH arrivals AS (SELECT indice, dt_particao, day, min(uploaded_at) AS arrived_at FROM {DATED_ROWS} GROUP BY ALL)
    SELECT indice, dt_particao, arrived_at, ({utc_date_sql("arrived_at")} - day)::INTEGER AS delay_days,
           (SELECT count(*) FROM arrivals other
            WHERE other.indice = own.indice AND other.day > own.day
                  AND other.arrived_at < own.arrived_at) AS overtaken_by
    FROM arrivals own WHERE delay_days > 0
"""

RECONCILE_RAW_REFINED = f"""
    SELECT indice, dt_particao, coalesce(len(raw), 0) AS raw_tickers, coalesce(len(refined), 0) AS refined_tickers,
           raw_tickers - coalesce(len(list_intersect(raw, refined)), 0) AS missing_tickers,
           refined_tickers - coalesce(len(list_intersect(raw, refined)), 0) AS extra_tickers,
           CASE WHEN refined IS NULL THEN 'not_refined' WHEN raw IS NULL THEN 'no_raw'
                WHEN missing_tickers + extra_tickers = 0 THEN 'same' ELSE 'differs' END AS status
    FROM (SELECT indice, dt_particao, list_distinct(list(codigo)) AS raw
          FROM raw_holdings WHERE {IS_ALLOWED_CLASS} GROUP BY ALL)
    FULL JOIN (SELECT indice, dt_particao, list_distinct(list(codigo)) AS refined FROM refined_history GROUP BY ALL)
    USING (indice, dt_particao)
"""

_ENTRIES = """
    SELECT object_key, codigo, max(part_percent) AS weight,
           list_sort(list(DISTINCT to_json((acao, tipo, qtde_teorica, part_percent)))) AS entries
"""

REUPLOAD_DIFFERENCES = f"""
    SELECT object_key, codigo,
           CASE WHEN old.entries IS NULL THEN 'added' WHEN new.entries IS NULL THEN 'removed' ELSE 'changed' END
               AS change_kind,
           old.weight AS old_weight, new.weight AS new_weight
    FROM ({_ENTRIES} FROM raw_holdings
          WHERE codigo IS NOT NULL AND object_key IN (SELECT object_key FROM raw_reuploads) GROUP BY ALL) old
    FULL JOIN ({_ENTRIES} FROM {LATEST_UPLOADS} WHERE codigo IS NOT NULL GROUP BY ALL) new USING (object_key, codigo)
    WHERE old.entries IS DISTINCT FROM new.entries
"""

EVENT_OBJECT_KEY = f"SELECT *, {TRIGGERS_REFINE} AS triggers FROM {KEYED_EVENTS}"

RECONCILE_ARRIVALS = f"""
    WITH records AS (
        SELECT *,
               unnest(range(json_array_length(CASE WHEN json_valid(body) THEN body END, '$.Records')::INT)) AS place
        FROM arrival_events),
    named AS (
        SELECT {record_key_sql("place")} AS object_key, min(place) AS first_place, count(DISTINCT event_id) AS events
        FROM records GROUP BY 1)
    SELECT object_key,
           CASE WHEN size_bytes IS NULL THEN 'not_stored' WHEN events IS NULL THEN 'never_notified'
                WHEN first_place > 0 THEN 'never_first' END AS problem,
           coalesce(events, 0) AS event_count
    FROM named FULL JOIN lake_objects USING (object_key) WHERE {TRIGGERS_REFINE} AND problem IS NOT NULL
"""

PARTITION_FROM_PATH = f"""
    SELECT *, {SNAPSHOT_DATE} AS snapshot_date
    FROM (SELECT object_key,
                 [folder[13:] FOR folder IN string_split(object_key, '/')[:-2]
                  IF regexp_full_match(folder, 'dt_particao=[0-9]+')][-1] AS dt_particao
          FROM lake_objects
          WHERE regexp_matches(object_key, '^(raw|refined)/') AND NOT starts_with(object_key, 'raw/dt_particao=latest/')
                AND {_VISIBLE_PARQUET} AND size_bytes > 0)
"""

SMALL_FILE_REPORT = f"""
    SELECT parts[1] AS zone_name, parts[2][13:] AS dt_particao, count(*) AS file_count,
           count(DISTINCT parts[:-2]) AS folder_count, max(neighbours) AS max_folder_files,
           sum(size_bytes)::BIGINT AS total_bytes, median(size_bytes)::DOUBLE AS median_bytes
    FROM (SELECT *, string_split(object_key, '/') AS parts, count(*) OVER (PARTITION BY parts[:-2]) AS neighbours
          FROM lake_objects
          WHERE regexp_matches(object_key, '^(raw|refined)/dt_particao=[0-9]+/') AND {_VISIBLE_PARQUET})
    GROUP BY 1, 2
"""
