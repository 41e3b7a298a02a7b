"""DuckDB reference SQL for the exact ``analytics`` queries. Estimates and models are tested against bounds."""

from snapshot_lake.queries.common_sql import (
    DATED_ROWS,
    HOLDINGS,
    IS_ALLOWED_CLASS,
    LATEST_HOLDINGS,
)

_TIMELINE = f"""
    (SELECT *, lag(dt_particao) OVER timeline AS previous_dt, row_number() OVER timeline AS ordinal,
            lead(dt_particao) OVER timeline IS NULL AS is_latest
     FROM (SELECT DISTINCT indice, dt_particao FROM {HOLDINGS})
     WINDOW timeline AS (PARTITION BY indice ORDER BY dt_particao))
"""

_SNAPSHOT_COMPARISON = f"""
    (WITH pairs AS (SELECT * FROM {_TIMELINE} WHERE previous_dt IS NOT NULL), held AS {HOLDINGS}
     SELECT *
     FROM (SELECT indice, dt_particao, previous_dt, codigo, weight, true AS is_held
           FROM pairs JOIN held USING (indice, dt_particao))
     FULL JOIN (SELECT pairs.indice, pairs.dt_particao, previous_dt, codigo, weight AS old_weight, true AS was_held
                FROM pairs JOIN held ON held.indice = pairs.indice AND held.dt_particao = previous_dt)
     USING (indice, dt_particao, previous_dt, codigo))
"""

CLASS_WEIGHTS_DAILY = f"""
    SELECT indice, dt_particao,
           coalesce(sum(weight) FILTER (tipo = 'ON'), 0) AS weight_on,
           coalesce(sum(weight) FILTER (tipo = 'PN'), 0) AS weight_pn,
           coalesce(sum(weight) FILTER (tipo = 'PNA'), 0) AS weight_pna,
           coalesce(sum(weight) FILTER (tipo = 'PNB'), 0) AS weight_pnb,
           coalesce(sum(weight) FILTER (tipo = 'UNT'), 0) AS weight_unt,
           coalesce(sum(weight) FILTER (tipo IS NULL OR NOT {IS_ALLOWED_CLASS}), 0) AS weight_other
    FROM (SELECT indice, dt_particao, codigo, tipo, max(part_percent) AS weight
          FROM {DATED_ROWS} WHERE codigo IS NOT NULL GROUP BY ALL)
    GROUP BY ALL
"""

COMPOSITION_AS_OF = f"""
    SELECT as_of, indice, codigo, dt_particao, weight, (as_of - day)::INTEGER AS age_days
    FROM {HOLDINGS}
    JOIN (VALUES (DATE '2025-05-31'), (DATE '2025-06-30'), (DATE '2025-07-31')) days(as_of) ON day <= as_of
    QUALIFY day = max(day) OVER (PARTITION BY as_of, indice)
"""

TOP_HOLDINGS = f"""
    SELECT indice, dt_particao, (row_number() OVER heaviest)::INTEGER AS place, codigo, weight,
           sum(weight) OVER heaviest AS running_weight
    FROM {HOLDINGS} WHERE weight IS NOT NULL
    WINDOW heaviest AS (PARTITION BY indice, dt_particao ORDER BY weight DESC, codigo)
    QUALIFY place <= 10
"""

ISSUER_WEIGHTS = f"""
    SELECT indice, dt_particao, acao, list(codigo ORDER BY codigo) AS tickers, sum(weight) AS total_weight
    FROM {HOLDINGS} WHERE acao IS NOT NULL GROUP BY ALL HAVING count(*) >= 2
"""

WEIGHT_CONCENTRATION = f"""
    SELECT indice, dt_particao, count(*) AS holding_count, sum(share * share) AS hhi, max(share) AS max_share,
           list_sum(max(share, 5)) AS top5_share
    FROM (SELECT *, weight / sum(weight) OVER (PARTITION BY indice, dt_particao) AS share
          FROM {HOLDINGS} WHERE weight > 0)
    GROUP BY ALL
"""

# Iteratively cap weights and redistribute the excess; ten passes are enough to converge with a 10% cap.
CAPPED_WEIGHTS = f"""
    WITH RECURSIVE passes AS (
        SELECT indice, dt_particao, codigo, weight, count(*) OVER snapshot AS members, 0 AS pass,
               weight * 100 / sum(weight) OVER snapshot AS adjusted
        FROM {HOLDINGS} WHERE weight > 0 WINDOW snapshot AS (PARTITION BY indice, dt_particao)
        UNION ALL
        SELECT indice, dt_particao, codigo, weight, members, pass + 1,
               CASE WHEN adjusted >= 10 THEN 10
                    ELSE weight * (100 - 10 * count(*) FILTER (adjusted >= 10) OVER snapshot)
                         / sum(weight) FILTER (adjusted < 10) OVER snapshot END
        FROM passes WHERE pass < 10 WINDOW snapshot AS (PARTITION BY indice, dt_particao))
    SELECT indice, dt_particao, codigo, weight,
           CASE WHEN members <= 10 THEN 100 / members ELSE adjusted END AS capped_weight
    FROM passes WHERE pass = 10
"""

TICKER_BREADTH = f"""
    SELECT dt_particao, codigo, count(*) AS index_count, avg(weight) AS mean_weight, max(weight) AS max_weight,
           first(indice ORDER BY weight DESC, indice) FILTER (weight IS NOT NULL) AS top_indice
    FROM {HOLDINGS} GROUP BY ALL
"""

ROLLING_WEIGHTS = f"""
    SELECT indice, codigo, dt_particao, weight, count(weight) OVER recent AS weight_count,
           avg(weight) OVER recent AS mean_weight, min(weight) OVER recent AS min_weight,
           max(weight) OVER recent AS max_weight
    FROM {HOLDINGS}
    WINDOW recent AS (PARTITION BY indice, codigo ORDER BY day RANGE INTERVAL 29 DAYS PRECEDING)
"""

MEMBERSHIP_CHANGES = f"""
    SELECT indice, dt_particao, codigo, previous_dt, CASE WHEN is_held THEN 'entered' ELSE 'left' END AS change_kind,
           coalesce(weight, old_weight) AS weight
    FROM {_SNAPSHOT_COMPARISON} WHERE is_held IS NULL OR was_held IS NULL
"""

MEMBERSHIP_SPELLS = f"""
    SELECT indice, codigo, min(day) AS first_date, max(day) AS last_date, count(*) AS snapshot_count,
           bool_or(is_latest) AS is_current
    FROM (SELECT *, ordinal - row_number() OVER (PARTITION BY indice, codigo ORDER BY day) AS spell
          FROM {HOLDINGS} JOIN {_TIMELINE} USING (indice, dt_particao))
    GROUP BY indice, codigo, spell
"""

QUANTITY_CHANGES = f"""
    SELECT indice, codigo, dt_particao, lag(dt_particao) OVER timeline AS previous_dt, quantity,
           lag(quantity) OVER timeline AS previous_quantity, quantity / nullif(previous_quantity, 0) AS ratio
    FROM {HOLDINGS} WHERE quantity IS NOT NULL
    WINDOW timeline AS (PARTITION BY indice, codigo ORDER BY day)
    QUALIFY quantity <> previous_quantity
"""

INDEX_TURNOVER = f"""
    SELECT indice, dt_particao, previous_dt, sum(abs(coalesce(weight, 0) - coalesce(old_weight, 0))) / 2 AS turnover,
           count(*) - count(was_held) AS entered_count, count(*) - count(is_held) AS left_count
    FROM {_SNAPSHOT_COMPARISON} GROUP BY ALL
"""

INDEX_OVERLAP = f"""
    WITH members AS (SELECT *, count(*) OVER (PARTITION BY indice) AS size FROM {LATEST_HOLDINGS})
    SELECT a.indice AS indice_a, b.indice AS indice_b, count(*) AS shared_count,
           count(*) / (a.size + b.size - count(*)) AS jaccard,
           sum(least(coalesce(a.weight, 0), coalesce(b.weight, 0))) AS shared_weight
    FROM members a JOIN members b ON a.codigo = b.codigo AND a.indice < b.indice
    GROUP BY a.indice, b.indice, a.size, b.size HAVING 3 * count(*) >= a.size + b.size
"""

TICKER_NAME_HISTORY = f"""
    WITH prevailing AS (
        SELECT codigo, day, acao, tipo FROM {DATED_ROWS} WHERE codigo IS NOT NULL AND acao IS NOT NULL AND {IS_ALLOWED_CLASS}
        GROUP BY codigo, day, acao, tipo
        QUALIFY row_number() OVER (PARTITION BY codigo, day ORDER BY count(DISTINCT indice) DESC, acao, tipo) = 1),
    changes AS (
        SELECT * FROM prevailing WINDOW timeline AS (PARTITION BY codigo ORDER BY day)
        QUALIFY acao IS DISTINCT FROM lag(acao) OVER timeline OR tipo IS DISTINCT FROM lag(tipo) OVER timeline)
    SELECT codigo, day AS valid_from, lead(day) OVER (PARTITION BY codigo ORDER BY day) AS valid_to, acao, tipo
    FROM changes
"""

ISSUER_LINEAGE = """
    WITH RECURSIVE namings AS (
        SELECT codigo, acao FROM raw_holdings WHERE codigo IS NOT NULL
        UNION SELECT codigo, acao FROM refined_history WHERE codigo IS NOT NULL),
    reachable AS (
        SELECT DISTINCT codigo, codigo AS other FROM namings
        UNION
        SELECT reachable.codigo, next.codigo
        FROM reachable JOIN namings own ON own.codigo = other JOIN namings next ON next.acao = own.acao)
    SELECT reachable.codigo, min(other) AS issuer_key, count(DISTINCT other) AS ticker_count,
           count(DISTINCT acao) AS name_count
    FROM reachable JOIN namings ON namings.codigo = other GROUP BY reachable.codigo
"""
