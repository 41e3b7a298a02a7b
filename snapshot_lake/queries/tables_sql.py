"""Reference DuckDB SQL for the queries in ``tables``."""

from snapshot_lake.queries.common_sql import (
    CORRECTED_RAW,
    IS_ALLOWED_CLASS,
    RAW_COLUMNS,
    REFINED_RAW,
)

PARQUET_FILE_SCAN = "SELECT * FROM raw_holdings"

PARTITIONED_SCAN = PARQUET_FILE_SCAN

RECURSIVE_SCAN = """
    SELECT nullif(regexp_extract(dt_particao, '^[0-9]+$'), '') AS dt_particao, tipo, count(*) AS row_count
    FROM raw_holdings GROUP BY 1, 2
"""

SOURCE_FILE = """
    SELECT indice, 'dt_particao=' || dt_particao AS folder, count(*) AS row_count FROM raw_holdings GROUP BY ALL
"""

CATALOG_SCAN = "SELECT * FROM refined_history"

REGISTER_TABLE = (
    "SELECT dt_particao, tipo, count(*) AS row_count FROM refined_history GROUP BY ALL"
)

RAW_SNAPSHOT_SINK = f"""
    SELECT {RAW_COLUMNS} FROM raw_holdings WHERE dt_particao <> '20250731'
    UNION ALL SELECT {RAW_COLUMNS} FROM {CORRECTED_RAW} WHERE dt_particao = '20250731'
"""

REFINED_APPEND_SINK = (
    f"SELECT * FROM refined_history UNION ALL SELECT * FROM {REFINED_RAW}"
)

CLASS_OVERWRITE_SINK = CATALOG_SCAN

SUMMARY_OVERWRITE_SINK = (
    "SELECT tipo, count(DISTINCT acao) AS num_acoes FROM refined_history GROUP BY tipo"
)

CATALOG_UPDATE_SINK = """
    SELECT indice, dt_particao, tipo, count(DISTINCT acao) AS num_acoes FROM refined_history GROUP BY ALL
    UNION ALL SELECT indice, dt_particao, tipo, count(DISTINCT acao) FROM raw_holdings GROUP BY ALL
"""

CATALOG_SCHEMA_UPDATE = """
    SELECT dt_particao, tipo, count(DISTINCT acao) AS num_acoes,
           CASE WHEN dt_particao >= '20250701' THEN count(DISTINCT codigo) END AS num_codigos
    FROM raw_holdings GROUP BY dt_particao, tipo
"""

REPORT_CSV_SINK = """
    SELECT '"indice","dt_particao","tipo","num_acoes"' AS line
    UNION ALL
    SELECT '"' || concat_ws('","', indice, dt_particao, tipo, count(DISTINCT codigo)) || '"'
    FROM refined_history GROUP BY indice, dt_particao, tipo
"""

EXPORT_QUOTED_CSV = "SELECT * REPLACE (nullif(codigo, '') AS codigo, nullif(acao, '') AS acao) FROM refined_history"

QUALITY_ON_WRITE = f"""
    SELECT 'has_rows' AS rule_name, count(*) AS observed, count(*) > 0 AS passed FROM raw_holdings
    UNION ALL SELECT 'class_not_null', count(*), count(*) = 0 FROM raw_holdings WHERE tipo IS NULL
    UNION ALL SELECT 'class_known', count(*), count(*) = 0 FROM raw_holdings WHERE NOT {IS_ALLOWED_CLASS}
"""
