"""Reference DuckDB SQL for the queries in ``refining``."""

from snapshot_lake.queries.common_sql import (
    CORRECTED_RAW,
    DATED_ROWS,
    IS_ALLOWED_CLASS,
    KEYED_EVENTS,
    RAW_COLUMNS,
    REFINED_COLUMNS,
    REFINED_RAW,
    TRIGGERS_REFINE,
)

REFINE_SNAPSHOTS = f"SELECT * FROM {REFINED_RAW}"

REFINE_APPEND_RUNS = f"""
    SELECT dt_particao, tipo, dias_desde_pregao, count(*) AS row_count, count(DISTINCT codigo) AS ticker_count
    FROM (SELECT * FROM refined_history
          UNION ALL SELECT * FROM {REFINED_RAW}
          UNION ALL SELECT * REPLACE (dias_desde_pregao + 1 AS dias_desde_pregao) FROM {REFINED_RAW})
    GROUP BY ALL
"""

REFINE_APPEND_BY_TICKER = f"""
    SELECT * FROM {REFINED_RAW}
    UNION ALL SELECT * REPLACE (dias_desde_pregao + 1 AS dias_desde_pregao)
              FROM (SELECT {REFINED_COLUMNS} FROM {CORRECTED_RAW} WHERE {IS_ALLOWED_CLASS})
"""

MERGE_SMALL_FILES = f"""
    SELECT * EXCLUDE (later) REPLACE (dias_desde_pregao + later AS dias_desde_pregao)
    FROM (SELECT *, unnest([0, 1, 2]) AS later FROM {REFINED_RAW})
"""

REFINE_REPLACE_DATES = f"""
    SELECT * FROM refined_history WHERE dt_particao NOT IN (SELECT dt_particao FROM raw_holdings)
    UNION ALL SELECT * FROM {REFINED_RAW}
"""

REFINE_DAY_BY_TICKER = f"SELECT {REFINED_COLUMNS} FROM {CORRECTED_RAW} WHERE dt_particao = '20250731' AND {IS_ALLOWED_CLASS}"

REFINE_NOTIFIED_FILES = f"""
    SELECT object_key, event_count, count(upload_id) AS raw_rows, count(*) FILTER ({IS_ALLOWED_CLASS}) AS refined_rows
    FROM (SELECT object_key, count(DISTINCT event_id) AS event_count FROM {KEYED_EVENTS} WHERE {TRIGGERS_REFINE} GROUP BY ALL)
    LEFT JOIN raw_holdings USING (object_key) GROUP BY ALL
"""

REFINE_FILE_BY_CLASS = f"""
    SELECT tipo, count(*) AS row_count, count(qtde_teorica) AS quantity_count,
           sum(qtde_teorica)::DECIMAL(38, 0) AS quantity_sum
    FROM {REFINED_RAW} GROUP BY tipo
"""

PUBLISH_CLASS_SUMMARY = (
    "SELECT tipo, count(DISTINCT acao) AS num_acoes FROM raw_holdings GROUP BY tipo"
)

APPLY_REUPLOADS = f"SELECT upload_id, object_key, {RAW_COLUMNS} FROM {CORRECTED_RAW}"

COMPACT_REFINED_HISTORY = """
    SELECT DISTINCT * FROM refined_history
    QUALIFY rank() OVER (PARTITION BY indice, dt_particao ORDER BY dias_desde_pregao DESC NULLS LAST) = 1
"""

RECOVER_PARTITIONS = """
    WITH stored AS (
        SELECT parts[2][13:] AS dt_particao, parts[3][8:] AS codigo, count(*) AS files
        FROM (SELECT string_split(object_key, '/') AS parts FROM lake_objects WHERE size_bytes > 0)
        WHERE len(parts) = 4 AND parts[1] = 'refined' AND parts[2] GLOB 'dt_particao=?*' AND parts[3] GLOB 'codigo=?*'
              AND ends_with(parts[4], '.parquet') AND parts[4][1] NOT IN ('_', '.')
        GROUP BY ALL)
    SELECT dt_particao, codigo,
           CASE WHEN known IS NULL THEN 'added' WHEN files IS NULL THEN 'stale' ELSE 'kept' END AS status,
           coalesce(files, 0) AS file_count
    FROM stored
    FULL JOIN (SELECT DISTINCT dt_particao, codigo, true AS known FROM catalog_partitions) USING (dt_particao, codigo)
"""

TICKERS_PER_CLASS = f"""
    SELECT tipo, count(DISTINCT codigo) AS num_acoes FROM {REFINED_RAW} WHERE dt_particao = '20250731' GROUP BY tipo
"""

TICKERS_PER_CLASS_REPORT = TICKERS_PER_CLASS

CLASS_REPORT_HISTORY = f"""
    WITH versions AS (SELECT * FROM raw_holdings UNION ALL SELECT * FROM raw_reuploads),
    uploads AS (SELECT object_key, upload_id, min(uploaded_at) AS happened FROM versions GROUP BY ALL),
    files AS (SELECT DISTINCT dt_particao, object_key FROM versions),
    instants AS (SELECT DISTINCT dt_particao, happened AS valid_from FROM files JOIN uploads USING (object_key)),
    standing AS (
        SELECT dt_particao, valid_from, object_key, max(upload_id) AS upload_id
        FROM instants JOIN files USING (dt_particao) JOIN uploads USING (object_key)
        WHERE happened <= valid_from GROUP BY ALL),
    counts AS (
        SELECT dt_particao, tipo, valid_from, count(DISTINCT codigo) AS tickers
        FROM standing JOIN versions USING (dt_particao, object_key, upload_id) GROUP BY ALL),
    changes AS (
        SELECT dt_particao, tipo, valid_from, coalesce(tickers, 0) AS num_acoes
        FROM instants JOIN (SELECT DISTINCT dt_particao, tipo FROM versions WHERE {IS_ALLOWED_CLASS}) USING (dt_particao)
        LEFT JOIN counts USING (dt_particao, tipo, valid_from)
        QUALIFY num_acoes <> lag(num_acoes, 1, 0) OVER (PARTITION BY dt_particao, tipo ORDER BY valid_from))
    SELECT dt_particao, tipo, valid_from,
           lead(valid_from) OVER (PARTITION BY dt_particao, tipo ORDER BY valid_from) AS valid_to, num_acoes
    FROM changes
"""

NAMES_PER_CLASS = (
    f"SELECT tipo, count(DISTINCT acao) AS num_acoes FROM {REFINED_RAW} GROUP BY tipo"
)

ROWS_PER_CLASS = f"SELECT tipo, count(*) AS row_count FROM {REFINED_RAW} GROUP BY tipo"

DISTINCT_CLASSES = "SELECT DISTINCT tipo FROM raw_holdings"

TICKERS_PER_CLASS_ROLLUP = f"""
    SELECT coalesce(dt_particao, month, 'all') AS period, coalesce(class, 'all') AS tipo,
           count(DISTINCT codigo) AS ticker_count, count(DISTINCT acao) AS name_count, count(*) AS row_count
    FROM (SELECT dt_particao, dt_particao[:6] AS month, tipo AS class, codigo, acao
          FROM {DATED_ROWS} WHERE {IS_ALLOWED_CLASS})
    GROUP BY ROLLUP (month, dt_particao), ROLLUP (class) HAVING count(*) > 0
"""

TICKER_LOOKUP = f"""
    WITH ranked AS (
        SELECT codigo, row_number() OVER (ORDER BY count(*), codigo) AS place, count(*) OVER () AS places
        FROM {REFINED_RAW} WHERE codigo IS NOT NULL GROUP BY codigo)
    SELECT * FROM {REFINED_RAW}
    WHERE codigo IN (SELECT codigo FROM ranked WHERE place IN (1, (places + 1) // 2, places))
"""
