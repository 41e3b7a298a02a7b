"""Reference DuckDB SQL for the queries in ``rows``."""

from snapshot_lake.queries.common_sql import (
    AGE,
    IS_ALLOWED_CLASS,
    QUANTITY,
    RAW_COLUMNS,
    REFINED_COLUMNS,
    REFINED_RAW,
    SNAPSHOT_DATE,
    utc_date_sql,
)

_NOW = "TIMESTAMPTZ '2025-07-31 12:00:00+00'"
_UPLOAD_AGE = (
    f"(DATE '2025-07-31' - {utc_date_sql('uploaded_at')})::INTEGER AS days_since_upload"
)

RENAME_COLUMNS = """
    SELECT indice, dt_particao, codigo AS "Código", acao AS "Ação", tipo AS "Tipo", qtde_teorica AS "Qtde. Teórica",
           part_percent AS "Part. (%)"
    FROM raw_holdings
"""

SELECT_COLUMNS = "SELECT indice, dt_particao, codigo, part_percent FROM raw_holdings"

DERIVE_COLUMNS = f"SELECT {REFINED_COLUMNS} FROM raw_holdings"

VALID_CLASS_FILTER = f"SELECT {RAW_COLUMNS} FROM raw_holdings WHERE {IS_ALLOWED_CLASS}"

DROP_NULL_CLASS = f"SELECT {RAW_COLUMNS} FROM raw_holdings WHERE tipo IS NOT NULL"

SNAPSHOT_FILTER = (
    f"SELECT {RAW_COLUMNS} FROM raw_holdings WHERE dt_particao = '20250731'"
)

GROUPED_INTEGER = f"""
    SELECT qtde_teorica AS quantity_text, count(*) AS row_count, {QUANTITY} AS quantity
    FROM raw_holdings GROUP BY qtde_teorica
"""

PARSE_PARTITION_DATE = f"""
    SELECT indice, dt_particao, count(*) AS row_count, {SNAPSHOT_DATE} AS snapshot_date
    FROM raw_holdings GROUP BY indice, dt_particao
"""

DAYS_SINCE_SESSION = f"""
    SELECT indice, dt_particao, count(*) AS row_count, {AGE} AS dias_desde_pregao
    FROM raw_holdings GROUP BY indice, dt_particao
"""

DAYS_SINCE_TIMESTAMP = (
    f"SELECT DISTINCT object_key, uploaded_at, {_UPLOAD_AGE} FROM raw_holdings"
)

PROCESSING_TIMESTAMP = f"SELECT {RAW_COLUMNS}, {_NOW} AS processed_at FROM raw_holdings"

CUSTOM_TRANSFORM = f"SELECT *, {_NOW} AS refined_at FROM {REFINED_RAW}"

SQL_STEP = """
    SELECT dt_particao, count(DISTINCT object_key) AS pending_files,
           count(DISTINCT object_key) FILTER (object_key IN (SELECT object_key FROM raw_holdings)) AS replacing_files
    FROM raw_reuploads GROUP BY dt_particao
"""

STAMP_AND_AGE_ROWS = f"""
    SELECT {RAW_COLUMNS}, {_NOW} AS processed_at, 0 AS dias_desde_pregao, {_UPLOAD_AGE} FROM raw_holdings
"""

TABLE_SHAPE = """
    SELECT count(*) AS row_count, (SELECT count(*)::INTEGER FROM (DESCRIBE raw_holdings)) AS column_count
    FROM raw_holdings
"""

PREVIEW_ROWS = f"SELECT {RAW_COLUMNS} FROM raw_holdings ORDER BY ALL NULLS LAST LIMIT 5"
