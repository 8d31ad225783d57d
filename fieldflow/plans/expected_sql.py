"""Building blocks of the DuckDB queries that state each job's expected result.

The queries run over views named like the raw tables (``commercial_orders``,
``emergency_orders``, ``lookup_sheet``).  Each job module keeps its own query
next to the job as a top-level constant composed from these fragments.
"""

from __future__ import annotations

WS = "' ' || chr(9) || chr(10) || chr(13) || chr(12)"


def strip_sql(col: str) -> str:
    return f"trim({col}, {WS})"


def iso_sql(col: str) -> str:
    t = strip_sql(col)
    return (f"CASE WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
            f"THEN try_strptime({t}, '%Y-%m-%d %H:%M:%S') END")


def dmy_sql(col: str) -> str:
    t = strip_sql(col)
    return (f"CASE WHEN regexp_full_match({t}, '\\d{{2}}/\\d{{2}}/\\d{{4}} \\d{{2}}:\\d{{2}}') "
            f"THEN try_strptime({t}, '%d/%m/%Y %H:%M') END")


def time_sql(col: str) -> str:
    return f"coalesce({iso_sql(col)}, {dmy_sql(col)})"


TIMES = ["requested_at", "travel_start", "travel_end", "work_start", "work_end"]

RAW_LINES = f"""
SELECT 'COMERCIAL' AS channel, crew, order_ref, city, order_type, order_subtype, outcome,
       requested_at, travel_start, travel_end, work_start, work_end, source_file, loaded_at,
       CASE WHEN regexp_full_match(order_ref, '[0-9]+') THEN TRY_CAST(order_ref AS BIGINT) END AS order_no
FROM commercial_orders
UNION ALL
SELECT 'EMERGENCIAL' AS channel, crew, occurrence_ref AS order_ref, city, cause AS order_type,
       complaint AS order_subtype, outcome, opened_at AS requested_at, travel_start, travel_end,
       work_start, work_end, source_file, loaded_at,
       coalesce(TRY_CAST(trunc(TRY_CAST({strip_sql("split_part(occurrence_ref, '-', 1)")} AS DECIMAL(38,9))) AS BIGINT), 0) AS order_no
FROM emergency_orders
"""

PARSED_LINES = f"""
SELECT channel, crew, order_ref, order_no, city, order_type, order_subtype, outcome,
       {', '.join(f'{time_sql(c)} AS {c}' for c in TIMES)},
       source_file, CAST(loaded_at AS TIMESTAMP) AS loaded_at
FROM ({RAW_LINES})
"""

LISTED_CITIES = """
SELECT DISTINCT substr(city, 1, length(city) - 5) AS listed_city
FROM lookup_sheet WHERE ends_with(city, ' - GO')
"""

GAPS = """
SELECT channel,
       count(*) FILTER (WHERE requested_at IS NOT NULL AND travel_start IS NOT NULL) AS pairs,
       CAST(sum(epoch_us(travel_start) - epoch_us(requested_at))
            // NULLIF(count(*) FILTER (WHERE requested_at IS NOT NULL AND travel_start IS NOT NULL), 0)
            AS BIGINT) AS gap_us
FROM parsed GROUP BY channel
"""


def repair_ctes(extra: str = "") -> str:
    """Repaired lines over the CTE ``parsed``; ``extra`` lists passthrough columns."""
    return f"""
listed AS ({LISTED_CITIES}),
gaps AS ({GAPS}),
named AS (
  SELECT p.channel,
         CASE WHEN starts_with(p.crew, 'PIR') THEN 'PRI' || substr(p.crew, 4) ELSE p.crew END AS crew,
         p.order_ref, p.order_no,
         CASE WHEN l.listed_city IS NOT NULL THEN p.city || ' - GO' ELSE p.city END AS city,
         p.order_type, p.order_subtype, coalesce(p.outcome, 'EFETIVA') AS outcome,
         p.requested_at,
         coalesce(p.travel_start, p.requested_at + to_microseconds(g.gap_us)) AS travel_start,
         p.travel_end, p.work_start, p.work_end, p.source_file, p.loaded_at{extra}
  FROM parsed p LEFT JOIN listed l ON p.city = l.listed_city
  LEFT JOIN gaps g ON p.channel = g.channel
),
fill1 AS (SELECT * REPLACE (coalesce(travel_end, travel_start + INTERVAL 1 HOUR) AS travel_end) FROM named),
fill2 AS (SELECT * REPLACE (coalesce(work_start, travel_end) AS work_start) FROM fill1),
fill3 AS (SELECT * REPLACE (coalesce(work_end, work_start + INTERVAL 1 HOUR) AS work_end) FROM fill2),
repaired AS (
  SELECT channel, crew, order_ref, order_no, city, order_type, order_subtype, outcome,
         requested_at, travel_start, greatest(travel_start, travel_end) AS travel_end,
         work_start, greatest(work_start, work_end) AS work_end, source_file, loaded_at,
         coalesce(CAST((epoch_us(travel_start) - epoch_us(requested_at)) // 60000000 AS BIGINT), 0)
           AS response_min{extra.replace("p.", "")}
  FROM fill3
)
"""


REPAIR_CTES = repair_ctes()
WITH_REPAIRED = f"WITH parsed AS ({PARSED_LINES}),\n{REPAIR_CTES}"

WORKLOAD = """
SELECT channel, crew, 'day' AS grain, CAST(travel_start AS DATE) AS period,
       CAST(count(DISTINCT order_no) AS BIGINT) AS orders
FROM repaired WHERE crew IS NOT NULL AND travel_start IS NOT NULL GROUP BY ALL
UNION ALL
SELECT channel, crew, 'month', CAST(date_trunc('month', travel_start) AS DATE),
       CAST(count(DISTINCT order_no) AS BIGINT)
FROM repaired WHERE crew IS NOT NULL AND travel_start IS NOT NULL GROUP BY ALL
"""

FAILURES = """
SELECT channel, city, 'day' AS grain, CAST(travel_start AS DATE) AS period,
       CAST(count(DISTINCT order_no) AS BIGINT) AS failed_orders
FROM repaired WHERE outcome = 'NÃO EFETIVA' AND city IS NOT NULL AND travel_start IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT channel, city, 'month', CAST(date_trunc('month', travel_start) AS DATE),
       CAST(count(DISTINCT order_no) AS BIGINT)
FROM repaired WHERE outcome = 'NÃO EFETIVA' AND city IS NOT NULL AND travel_start IS NOT NULL
GROUP BY ALL
"""

LISTS = ["crew", "city", "outcome", "service_type", "service_subtype", "complaint", "cause"]

DIMENSIONS = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS dimension, {n} AS label, CAST(coalesce({n}_id, 0) AS BIGINT) AS id "
    f"FROM lookup_sheet WHERE {n} IS NOT NULL"
    for n in LISTS
)

ENRICHED_SELECT = """
  e.crew, e.order_no, e.city, e.order_type, e.order_subtype, e.outcome, e.requested_at,
  e.travel_start, e.travel_end, e.work_start, e.work_end,
  dc.id AS crew_id, dm.id AS city_id, dout.id AS outcome_id, dt.id AS type_id, ds.id AS subtype_id,
  e.crew_orders_month, e.crew_orders_day, e.city_failed_month, e.city_failed_day, e.response_min
"""

# Enriched lines of both feeds with their channel; needs ``repaired`` in scope.
ENRICH_CTES = f"""
workload AS ({WORKLOAD}),
failures AS ({FAILURES}),
dims AS ({DIMENSIONS}),
counted AS (
  SELECT r.*, cm.orders AS crew_orders_month, cd.orders AS crew_orders_day,
         coalesce(fm.failed_orders, 0) AS city_failed_month,
         coalesce(fd.failed_orders, 0) AS city_failed_day
  FROM repaired r
  LEFT JOIN workload cm ON cm.channel = r.channel AND cm.crew = r.crew AND cm.grain = 'month'
       AND cm.period = CAST(date_trunc('month', r.travel_start) AS DATE)
  LEFT JOIN workload cd ON cd.channel = r.channel AND cd.crew = r.crew AND cd.grain = 'day'
       AND cd.period = CAST(r.travel_start AS DATE)
  LEFT JOIN failures fm ON fm.channel = r.channel AND fm.city = r.city AND fm.grain = 'month'
       AND fm.period = CAST(date_trunc('month', r.travel_start) AS DATE)
  LEFT JOIN failures fd ON fd.channel = r.channel AND fd.city = r.city AND fd.grain = 'day'
       AND fd.period = CAST(r.travel_start AS DATE)
),
commercial_enriched AS (
  SELECT {ENRICHED_SELECT}
  FROM counted e
  JOIN dims dc ON dc.dimension = 'crew' AND dc.label = e.crew
  JOIN dims dm ON dm.dimension = 'city' AND dm.label = e.city
  JOIN dims dout ON dout.dimension = 'outcome' AND dout.label = e.outcome
  JOIN dims dt ON dt.dimension = 'service_type' AND dt.label = e.order_type
  JOIN dims ds ON ds.dimension = 'service_subtype' AND ds.label = e.order_subtype
  WHERE e.channel = 'COMERCIAL'
),
emergency_enriched AS (
  SELECT {ENRICHED_SELECT}
  FROM counted e
  JOIN dims dc ON dc.dimension = 'crew' AND dc.label = e.crew
  JOIN dims dm ON dm.dimension = 'city' AND dm.label = e.city
  JOIN dims dout ON dout.dimension = 'outcome' AND dout.label = e.outcome
  LEFT JOIN dims dt ON dt.dimension = 'cause' AND dt.label = e.order_type
  JOIN dims ds ON ds.dimension = 'complaint' AND ds.label = e.order_subtype
  WHERE e.channel = 'EMERGENCIAL'
),
unified AS (
  SELECT *, 'COMERCIAL' AS channel, CAST(1001 AS BIGINT) AS channel_id FROM commercial_enriched
  UNION ALL
  SELECT *, 'EMERGENCIAL' AS channel, CAST(1002 AS BIGINT) AS channel_id FROM emergency_enriched
)
"""

WITH_UNIFIED = f"{WITH_REPAIRED},\n{ENRICH_CTES}"


def features_ctes(as_of_quarter_limit: int) -> str:
    """Training features over ``unified``; the horizon limit is a quarter ordinal."""
    return f"""
durations AS (
  SELECT *,
    (epoch_us(work_end) - epoch_us(travel_start)) / 60000000.0 AS service_min,
    (epoch_us(work_end) - epoch_us(work_start)) / 60000000.0 AS work_min,
    (epoch_us(travel_end) - epoch_us(travel_start)) / 60000000.0 AS travel_min
  FROM unified
),
features AS (
  SELECT *,
    CAST(request_month + 3 AS INTEGER) AS future_month,
    coalesce(future_quarter <= {as_of_quarter_limit}, false) AS in_horizon
  FROM (
    SELECT *,
      CAST(isodow(travel_end) - 1 AS INTEGER) AS travel_end_weekday,
      CAST(month(travel_end) AS INTEGER) AS travel_end_month,
      CAST(isodow(travel_start) - 1 AS INTEGER) AS travel_start_weekday,
      CAST(month(travel_start) AS INTEGER) AS travel_start_month,
      CAST(isodow(requested_at) - 1 AS INTEGER) AS request_weekday,
      CAST(month(requested_at) AS INTEGER) AS request_month,
      CAST((year(requested_at + INTERVAL 3 MONTH) - 1970) * 4
           + quarter(requested_at + INTERVAL 3 MONTH) - 1 AS INTEGER) AS future_quarter
    FROM durations
    WHERE response_min <= CASE channel_id WHEN 1001 THEN 7200 WHEN 1002 THEN 1440 END
      AND travel_min <= 120
  )
)
"""
