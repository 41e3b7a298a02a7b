"""Reference DuckDB batch SQL for the output of the ``streams`` jobs once all input has been processed."""

from snapshot_lake.queries.common_sql import (
    CORRECTED_RAW,
    IS_ALLOWED_CLASS,
    KEYED_EVENTS,
    LATEST_HOLDINGS,
    LATEST_UPLOADS,
    PREFIX_CLASS,
    REFINED_COLUMNS,
    REFINED_RAW,
    TRIGGERS_REFINE,
    WEIGHT,
    stored_snapshots_sql,
    latest_valid_records_sql,
)

REFINE_ON_ARRIVAL = f"SELECT * FROM {REFINED_RAW}"


def _build_notification_refine_sql(deliveries: str, columns: str) -> str:
    """Build SQL selecting each file's version (original or re-upload) as of its latest notification delivery."""
    return f"""
        WITH announced AS (
            SELECT object_key, coalesce(max(received_at) >= min(uploaded_at), false) AS after_overwrite
            FROM {deliveries} LEFT JOIN raw_reuploads USING (object_key) WHERE {TRIGGERS_REFINE} GROUP BY object_key)
        SELECT {columns}
        FROM (SELECT *, false AS after_overwrite FROM raw_holdings UNION ALL SELECT *, true FROM {LATEST_UPLOADS})
        JOIN announced USING (object_key, after_overwrite) WHERE {IS_ALLOWED_CLASS}
    """


_FIRST_DELIVERIES = f"(SELECT event_id, object_key, min(received_at) AS received_at FROM {KEYED_EVENTS} GROUP BY ALL)"

REFINE_ON_NOTIFICATION = _build_notification_refine_sql(
    _FIRST_DELIVERIES, REFINED_COLUMNS
)

STREAM_REFINE_NOTIFICATIONS = _build_notification_refine_sql(
    KEYED_EVENTS, f"object_key, upload_id, {REFINED_COLUMNS}"
)

RESUME_FROM_CHECKPOINT = f"""
    SELECT CASE WHEN uploaded_at < TIMESTAMPTZ '2025-07-01 00:00:00+00' THEN 1 ELSE 3 END AS run_no, dt_particao,
           count(*) AS rows_added
    FROM raw_holdings WHERE {IS_ALLOWED_CLASS} GROUP BY ALL
"""

STREAM_INGEST_DOWNLOADS = stored_snapshots_sql()

STREAM_LANDING_TO_REFINED = f"""
    SELECT {REFINED_COLUMNS}
    FROM (SELECT * REPLACE ({PREFIX_CLASS} AS tipo, {WEIGHT} AS part_percent) FROM {latest_valid_records_sql()})
    WHERE {IS_ALLOWED_CLASS}
"""

STREAM_REUPLOADS = (
    f"SELECT upload_id, {REFINED_COLUMNS} FROM {CORRECTED_RAW} WHERE {IS_ALLOWED_CLASS}"
)

STREAM_CLASS_SUMMARY = f"""
    SELECT dt_particao, tipo, count(DISTINCT codigo) AS ticker_count, count(DISTINCT acao) AS name_count,
           count(*) AS row_count
    FROM raw_holdings WHERE {IS_ALLOWED_CLASS} GROUP BY ALL
"""

STREAM_LATEST_COMPOSITION = (
    f"SELECT indice, codigo, dt_particao, weight FROM {LATEST_HOLDINGS}"
)

STREAM_TRIGGER_DEDUP = (
    f"SELECT DISTINCT event_id, object_key FROM {KEYED_EVENTS} WHERE {TRIGGERS_REFINE}"
)

STREAM_ARRIVAL_COUNTS = f"""
    SELECT to_timestamp(floor(epoch(received_at) / 3600) * 3600) AS hour_start,
           count(*) FILTER ({TRIGGERS_REFINE}) AS triggering, count(object_key) FILTER (NOT {TRIGGERS_REFINE}) AS ignored,
           count(*) - count(object_key) AS unreadable
    FROM {KEYED_EVENTS} GROUP BY 1
"""

STREAM_UPLOAD_BURSTS = f"""
    WITH deliveries AS (
        SELECT regexp_replace(object_key, '[^/]*$', '') AS folder, received_at,
               epoch_us(received_at - lag(received_at) OVER (PARTITION BY folder ORDER BY received_at)) AS pause
        FROM {KEYED_EVENTS} WHERE {TRIGGERS_REFINE})
    SELECT folder, min(received_at) AS first_at, max(received_at) AS last_at, count(*) AS delivery_count
    FROM (SELECT *, count(*) FILTER (pause > 600000000) OVER (PARTITION BY folder ORDER BY received_at) AS burst
          FROM deliveries)
    GROUP BY folder, burst
"""
