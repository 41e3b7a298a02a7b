"""DuckDB reference SQL for the ``corrections`` queries. The SQL recomputes each lake state in full."""

from snapshot_lake.queries.common_sql import IS_ALLOWED_CLASS

CORRECTION_LEDGER = f"""
    WITH numbered AS (
        SELECT *, CASE WHEN min(uploaded_at) OVER (PARTITION BY object_key, upload_id)
                            < TIMESTAMPTZ '2025-07-01 00:00:00+00' THEN 1 ELSE 2 END AS since
        FROM raw_reuploads),
    stored AS (
        SELECT *, 0 AS since FROM raw_holdings
        UNION ALL
        SELECT * FROM numbered QUALIFY upload_id = max(upload_id) OVER (PARTITION BY object_key ORDER BY since)),
    lives AS (
        SELECT object_key, since, lead(since, 1, 3) OVER (PARTITION BY object_key ORDER BY since) AS until
        FROM (SELECT DISTINCT object_key, since FROM stored)),
    states AS (
        SELECT * FROM stored JOIN lives USING (object_key, since)
        JOIN (VALUES (0), (1), (2)) AS runs (run_no) ON run_no BETWEEN since AND until WHERE {IS_ALLOWED_CLASS}),
    counts AS (
        SELECT run_no, dt_particao, tipo, count(*) FILTER (until = run_no) AS rows_removed,
               count(*) FILTER (since = run_no) AS rows_added, count(*) FILTER (until > run_no) AS row_count
        FROM states GROUP BY ALL)
    SELECT * FROM counts
    JOIN (SELECT run_no, tipo, count(DISTINCT acao) FILTER (until > run_no) AS num_acoes FROM states GROUP BY ALL)
    USING (run_no, tipo) WHERE rows_removed + rows_added > 0
"""

_UPLOADS = f"""
    (SELECT *, coalesce(upload_id = max(upload_id) FILTER (made_at < TIMESTAMPTZ '2025-08-01 00:00:00+00')
                                    OVER (PARTITION BY object_key), false) AS is_present
     FROM (SELECT object_key, upload_id, min(uploaded_at) AS made_at, count(*) AS row_count,
                  count(*) FILTER ({IS_ALLOWED_CLASS}) AS kept_count
           FROM (SELECT * FROM raw_holdings UNION ALL SELECT * FROM raw_reuploads) GROUP BY ALL))
"""

RESTORE_LAKE_AS_OF = f"""
    SELECT object_key,
           CASE WHEN restored IS NULL THEN 'removed' WHEN restored = held THEN 'kept' ELSE 'reverted' END AS outcome,
           held AS old_upload_id, restored AS upload_id, raw_rows, refined_rows
    FROM (SELECT object_key, max(upload_id) AS held, max(upload_id) FILTER (is_present) AS restored,
                 coalesce(max(row_count) FILTER (is_present), 0) AS raw_rows,
                 coalesce(max(kept_count) FILTER (is_present), 0) AS refined_rows
          FROM {_UPLOADS} GROUP BY object_key)
"""

RECOVERABLE_VERSIONS = (
    f"SELECT object_key, upload_id, made_at, row_count, is_present FROM {_UPLOADS}"
)

INDEX_LOADED_FILES = "SELECT DISTINCT indice, object_key, dt_particao FROM raw_holdings"
