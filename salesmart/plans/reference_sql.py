"""Reference SQL (DuckDB dialect) stating what the pipeline computes.

Each constant is a standalone query over the raw feed tables registered as
views under their own names (``raw_orders``, ``raw_order_details``,
``raw_pizzas``, ``raw_pizza_types``). They restate the rules of the silver and
gold layers row by row, with window functions instead of the set-based folds
the Spark jobs use, and serve as an independent check of those jobs.
"""

from __future__ import annotations

_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)"


def _trim(x: str) -> str:
    return f"trim({x}, {_WS})"


def _lenient_int(x: str) -> str:
    t = _trim(x)
    return (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
        f"THEN TRY_CAST(regexp_extract({t}, '^[+-]?[0-9]*') || "
        f"CASE WHEN regexp_extract({t}, '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE '' END AS INTEGER) END)"
    )


def _normalize_key(x: str) -> str:
    return f"CAST({_lenient_int(x)} AS VARCHAR)"


def _strict_date(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({x} AS DATE) END)"


def _price(x: str) -> str:
    t = _trim(x)
    r = f"round(TRY_CAST({t} AS DECIMAL(38,10)), 2)"
    return (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') "
        f"AND abs({r}) < 100 THEN CAST({r} AS DECIMAL(4,2)) END)"
    )


def _weight(x: str) -> str:
    return (
        f"(CASE {x} WHEN 'S' THEN 1 WHEN 'M' THEN 2 WHEN 'L' THEN 3 WHEN 'XL' THEN 4 "
        f"WHEN 'XXL' THEN 5 ELSE {_lenient_int(x)} END)"
    )


def _round_half_up(total: str, days: str) -> str:
    """Exact half-up rounding of total/days to 2 places, via integer hundredths."""
    cents = f"CAST(round({total} * 100) AS HUGEINT)"
    return (
        f"(sign({cents}) * ((2 * abs({cents}) + {days}) // (2 * {days})))"
    )


def _avg_decimal(total: str, days: str) -> str:
    return f"CAST({_round_half_up(total, days)} * 0.01 AS DECIMAL(15,2))"


def _avg_double(total: str, days: str) -> str:
    return f"CAST({_round_half_up(total, days)} AS DOUBLE) / 100"


# Runs of the order feeds, each feed's snapshot in force, cleaned headers and
# lines per snapshot, batches per run and the replayed upsert.
ORDER_LINES_CTES = f"""
h_raw AS (SELECT NULLIF(order_id, '') AS order_id, NULLIF(date, '') AS date, NULLIF(time, '') AS time,
                 landed_at FROM raw_orders WHERE contains(file_name, 'orders')),
l_raw AS (SELECT NULLIF(order_details_id, '') AS order_details_id, NULLIF(order_id, '') AS order_id,
                 NULLIF(pizza_id, '') AS pizza_id, NULLIF(quantity, '') AS quantity, landed_at
          FROM raw_order_details WHERE contains(file_name, 'order_details')),
o_arr AS (SELECT DISTINCT landed_at AS run_at, 1 AS h, 0 AS l FROM h_raw
          UNION ALL SELECT DISTINCT landed_at, 0, 1 FROM l_raw),
o_runs0 AS (SELECT run_at, max(h) AS h, max(l) AS l FROM o_arr GROUP BY run_at),
o_runs AS (SELECT run_at,
                  max(CASE WHEN h = 1 THEN run_at END) OVER (ORDER BY run_at ROWS UNBOUNDED PRECEDING) AS h_at,
                  max(CASE WHEN l = 1 THEN run_at END) OVER (ORDER BY run_at ROWS UNBOUNDED PRECEDING) AS l_at
           FROM o_runs0),
h_typed AS (SELECT landed_at, {_normalize_key('order_id')} AS order_id, {_strict_date('date')} AS order_date,
                   time AS order_time FROM h_raw),
h_clean AS (SELECT landed_at, order_id, coalesce(order_date, DATE '9999-12-31') AS order_date,
                   coalesce(order_time, '99:99:99') AS order_time
            FROM (SELECT *, row_number() OVER (PARTITION BY landed_at, order_id
                                               ORDER BY order_date ASC NULLS LAST, order_time ASC NULLS LAST) AS rn
                  FROM h_typed WHERE order_id IS NOT NULL) WHERE rn = 1),
l_clean AS (SELECT landed_at, order_details_id AS line_id, order_id, pizza_id AS sku,
                   {_lenient_int('quantity')} AS quantity
            FROM (SELECT *, row_number() OVER (PARTITION BY landed_at, order_details_id
                                               ORDER BY order_id, pizza_id, quantity) AS rn
                  FROM l_raw WHERE order_details_id IS NOT NULL AND order_id IS NOT NULL
                                   AND pizza_id IS NOT NULL AND quantity IS NOT NULL) WHERE rn = 1),
o_batches AS (SELECT r.run_at, hc.order_id, hc.order_date, hc.order_time, lc.line_id, lc.sku, lc.quantity
              FROM o_runs r JOIN h_clean hc ON hc.landed_at = r.h_at
              LEFT JOIN l_clean lc ON lc.landed_at = r.l_at AND lc.order_id = hc.order_id),
order_lines AS (SELECT order_id, order_date, order_time, line_id, sku, quantity FROM (
                  SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY run_at DESC) AS rn
                  FROM o_batches WHERE line_id IS NOT NULL) WHERE rn = 1
                UNION ALL
                SELECT order_id, order_date, order_time, line_id, sku, quantity
                FROM o_batches WHERE line_id IS NULL)
"""

# Runs of the catalog feeds, typed SKUs enriched with products, effective
# dates, and the replayed upsert by (sku, effective_date).
PRICE_HISTORY_CTES = f"""
s_raw AS (SELECT NULLIF(pizza_id, '') AS pizza_id, NULLIF(pizza_type_id, '') AS pizza_type_id,
                 NULLIF(price, '') AS price, landed_at FROM raw_pizzas WHERE contains(file_name, 'pizzas')),
p_raw AS (SELECT NULLIF(pizza_type_id, '') AS pizza_type_id, NULLIF(name, '') AS name,
                 NULLIF(category, '') AS category, NULLIF(ingredients, '') AS ingredients, landed_at
          FROM raw_pizza_types WHERE contains(file_name, 'pizza_types')),
c_arr AS (SELECT DISTINCT landed_at AS run_at, 1 AS s, 0 AS p FROM s_raw
          UNION ALL SELECT DISTINCT landed_at, 0, 1 FROM p_raw),
c_runs0 AS (SELECT run_at, max(s) AS s, max(p) AS p FROM c_arr GROUP BY run_at),
c_runs1 AS (SELECT run_at,
                   max(CASE WHEN s = 1 THEN run_at END) OVER (ORDER BY run_at ROWS UNBOUNDED PRECEDING) AS s_at,
                   max(CASE WHEN p = 1 THEN run_at END) OVER (ORDER BY run_at ROWS UNBOUNDED PRECEDING) AS p_at
            FROM c_runs0),
c_runs AS (SELECT *, CASE WHEN run_at <= (SELECT min(s_at) FROM c_runs1) THEN DATE '2015-01-01'
                          ELSE CAST(run_at AS DATE) END AS effective_date FROM c_runs1),
c_batches AS (SELECT r.run_at, s.pizza_type_id AS product_id, s.pizza_id AS sku,
                     upper(regexp_extract(s.pizza_id, '[^_]*$')) AS size, {_price('s.price')} AS price,
                     p.name, p.category, p.ingredients AS components, r.effective_date
              FROM c_runs r JOIN s_raw s ON s.landed_at = r.s_at
              LEFT JOIN p_raw p ON p.landed_at = r.p_at AND p.pizza_type_id = s.pizza_type_id),
c_counts AS (SELECT sku, effective_date, run_at, count(*) AS n FROM c_batches WHERE sku IS NOT NULL
             GROUP BY ALL),
c_keys AS (SELECT sku, effective_date, min(run_at) AS first_run, max(run_at) AS last_run,
                  arg_min(n, run_at) AS first_n FROM c_counts GROUP BY ALL),
price_history AS (
  SELECT product_id, sku, size, price, name, category, components, effective_date
  FROM (SELECT b.*, unnest(range(CAST(CASE WHEN k.first_run = k.last_run THEN 1 ELSE k.first_n END
                                      AS BIGINT))) AS rep
        FROM c_batches b JOIN c_keys k ON b.sku = k.sku AND b.effective_date = k.effective_date
             AND b.run_at = k.last_run)
  UNION ALL
  SELECT product_id, sku, size, price, name, category, components, effective_date
  FROM c_batches WHERE sku IS NULL)
"""

PRICED_LINES_CTES = f"""
{ORDER_LINES_CTES.strip()},
{PRICE_HISTORY_CTES.strip()},
versions AS (SELECT sku, effective_date,
                    lead(effective_date) OVER (PARTITION BY sku ORDER BY effective_date) AS valid_to
             FROM (SELECT DISTINCT sku, effective_date FROM price_history WHERE sku IS NOT NULL)),
priced_lines AS (
  SELECT o.order_id, o.order_date, o.order_time, o.line_id, o.sku, o.quantity,
         h.product_id, h.size, h.price, h.name, h.category, h.components, h.effective_date,
         strftime(o.order_date, '%Y-%m') AS year_month
  FROM order_lines o
  LEFT JOIN (SELECT ph.*, v.valid_to FROM price_history ph
             JOIN versions v ON v.sku = ph.sku AND v.effective_date = ph.effective_date) h
    ON h.sku = o.sku AND h.effective_date <= o.order_date
       AND (h.valid_to IS NULL OR o.order_date < h.valid_to))
"""

EXPANDED_CTES = f"""
{PRICED_LINES_CTES.strip()},
expanded AS (
  SELECT line_id, order_date, year_month, sku, name, size, category, product_id, component, quantity,
         {_weight('size')} AS weight, quantity * {_weight('size')} AS component_units
  FROM (SELECT *, unnest(string_split(components, ', ')) AS component
        FROM priced_lines WHERE components IS NOT NULL))
"""

SILVER_ORDER_LINES = f"WITH {ORDER_LINES_CTES.strip()}\nSELECT * FROM order_lines"

SILVER_PRICE_HISTORY = f"WITH {PRICE_HISTORY_CTES.strip()}\nSELECT * FROM price_history"

SILVER_PRICED_LINES = f"WITH {PRICED_LINES_CTES.strip()}\nSELECT * FROM priced_lines"


def _revenue(dim: str) -> str:
    return f"""WITH {PRICED_LINES_CTES.strip()}
SELECT year_month, {dim}, count(DISTINCT order_date) AS active_days,
       CAST(sum(price) AS DECIMAL(14,2)) AS monthly_total,
       {_avg_decimal('sum(price)', 'count(DISTINCT order_date)')} AS daily_avg
FROM priced_lines GROUP BY year_month, {dim}"""


def _volume(dim: str, total: str) -> str:
    return f"""WITH {EXPANDED_CTES.strip()}
SELECT year_month, {dim}, count(DISTINCT order_date) AS active_days,
       CAST({total} AS BIGINT) AS monthly_total,
       {_avg_double(total, 'count(DISTINCT order_date)')} AS daily_avg
FROM expanded GROUP BY year_month, {dim}"""


REVENUE_BY_PRODUCT = _revenue("name")
REVENUE_BY_SIZE = _revenue("size")
REVENUE_BY_CATEGORY = _revenue("category")
VOLUME_BY_COMPONENT = _volume("component", "sum(component_units)")
VOLUME_BY_PRODUCT = _volume("name", "count(product_id)")
VOLUME_BY_SIZE = _volume("size", "count(product_id)")
VOLUME_BY_CATEGORY = _volume("category", "count(category)")
USAGE_BY_SIZE = _volume("size, component", "sum(component_units)")
USAGE_BY_PRODUCT = _volume("name, component", "sum(component_units)")
USAGE_BY_CATEGORY = _volume("category, component", "sum(component_units)")
USAGE_TOTAL = _volume("component", "sum(component_units)")

DAILY_PREAGGREGATE = f"""WITH {PRICED_LINES_CTES.strip()}
SELECT order_date, year_month, name, size, category, components, count(*) AS lines,
       count(price) AS priced, CAST(sum(price) AS DECIMAL(14,2)) AS price_sum,
       CAST(sum(quantity) AS BIGINT) AS quantity_sum
FROM priced_lines GROUP BY ALL"""

EXPAND_COMPONENTS = f"""WITH {EXPANDED_CTES.strip()}
SELECT line_id, order_date, year_month, sku, name, size, category, component, quantity,
       CAST(weight AS INTEGER) AS weight, CAST(component_units AS INTEGER) AS component_units
FROM expanded"""


def _over_priced(body: str) -> str:
    return f"WITH {PRICED_LINES_CTES.strip()}\n{body}"


def _over_history(body: str) -> str:
    return f"WITH {PRICE_HISTORY_CTES.strip()}\n{body}"


def _over_lines(body: str) -> str:
    return f"WITH {ORDER_LINES_CTES.strip()}\n{body}"


_VALUE = "CASE WHEN price IS NOT NULL AND quantity IS NOT NULL THEN price * quantity END"

REVENUE_WITH_QUANTITY = _over_priced(f"""
SELECT year_month, category, CAST(sum({_VALUE}) AS DECIMAL(25,2)) AS sales_value,
       CAST(sum(quantity) AS BIGINT) AS units, count(line_id) AS lines
FROM priced_lines GROUP BY year_month, category""")

UNITS_SOLD_BY_PRODUCT = _over_priced("""
SELECT year_month, name, CAST(sum(quantity) AS BIGINT) AS units, count(line_id) AS lines,
       count(DISTINCT order_id) AS orders
FROM priced_lines GROUP BY year_month, name""")

DAILY_REVENUE = _over_priced(f"""
SELECT order_date, count(DISTINCT order_id) AS orders, count(line_id) AS lines,
       CAST(sum(quantity) AS BIGINT) AS units, CAST(sum({_VALUE}) AS DECIMAL(25,2)) AS sales_value
FROM priced_lines GROUP BY order_date""")

AVERAGE_ORDER_VALUE = _over_priced(f"""
SELECT year_month, count(*) AS orders, CAST(sum(v) AS DECIMAL(25,2)) AS sales_value,
       CAST(sum(v) AS DOUBLE) / count(*) AS avg_order_value, CAST(sum(l) AS DOUBLE) / count(*) AS avg_lines
FROM (SELECT order_id, year_month, sum({_VALUE}) AS v, count({_VALUE}) AS n, count(line_id) AS l
      FROM priced_lines GROUP BY order_id, year_month) WHERE n > 0
GROUP BY year_month""")

HOURLY_ORDER_PROFILE = _over_lines("""
SELECT CAST(isodow(order_date) AS INTEGER) AS weekday,
       CASE WHEN regexp_full_match(order_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
            THEN CAST(substr(order_time, 1, 2) AS INTEGER) END AS hour,
       count(DISTINCT order_id) AS orders
FROM order_lines WHERE order_date <> DATE '9999-12-31' GROUP BY ALL""")

REVENUE_ROLLUP = _over_priced("""
SELECT CAST(3 - (grouping(year_month) + grouping(category) + grouping(name)) AS INTEGER) AS level,
       year_month, category, name, CAST(sum(price) AS DECIMAL(24,2)) AS revenue, count(*) AS lines
FROM priced_lines GROUP BY ROLLUP (year_month, category, name)""")

PIVOT_SIZE_BY_MONTH = _over_priced("""
SELECT year_month,
       CAST(sum(CASE WHEN size = 'S' THEN price END) AS DECIMAL(14,2)) AS s,
       CAST(sum(CASE WHEN size = 'M' THEN price END) AS DECIMAL(14,2)) AS m,
       CAST(sum(CASE WHEN size = 'L' THEN price END) AS DECIMAL(14,2)) AS l,
       CAST(sum(CASE WHEN size = 'XL' THEN price END) AS DECIMAL(14,2)) AS xl,
       CAST(sum(CASE WHEN size = 'XXL' THEN price END) AS DECIMAL(14,2)) AS xxl,
       CAST(sum(CASE WHEN size IS NULL OR size NOT IN ('S', 'M', 'L', 'XL', 'XXL') THEN price END)
            AS DECIMAL(14,2)) AS other
FROM priced_lines GROUP BY year_month""")

SIZE_MIX_SHARE = _over_priced("""
SELECT year_month, size, count(*) AS lines,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY year_month) AS share
FROM priced_lines WHERE line_id IS NOT NULL GROUP BY year_month, size""")

TOP_PRODUCTS_PER_MONTH = f"""WITH {PRICED_LINES_CTES.strip()},
mart AS (SELECT year_month, name, CAST(sum(price) AS DECIMAL(14,2)) AS monthly_total
         FROM priced_lines GROUP BY year_month, name)
SELECT year_month, name, monthly_total, CAST(rk AS INTEGER) AS rank FROM (
  SELECT *, rank() OVER (PARTITION BY year_month ORDER BY monthly_total DESC) AS rk
  FROM mart WHERE name IS NOT NULL AND monthly_total IS NOT NULL) WHERE rk <= 5"""

_CATEGORY_MART = f"""WITH {PRICED_LINES_CTES.strip()},
mart AS (SELECT year_month, category, CAST(sum(price) AS DECIMAL(14,2)) AS monthly_total
         FROM priced_lines GROUP BY year_month, category)"""

MONTH_OVER_MONTH_GROWTH = f"""{_CATEGORY_MART}
SELECT c.year_month, c.category, c.monthly_total, p.monthly_total AS prev_total,
       CASE WHEN p.monthly_total <> 0
            THEN CAST(c.monthly_total - p.monthly_total AS DOUBLE) / CAST(p.monthly_total AS DOUBLE) END AS growth
FROM mart c LEFT JOIN mart p
  ON p.year_month = strftime(CAST(c.year_month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
 AND p.category IS NOT DISTINCT FROM c.category"""

RUNNING_TOTAL_REVENUE = f"""{_CATEGORY_MART}
SELECT year_month, category, monthly_total,
       CAST(sum(monthly_total) OVER (PARTITION BY category, substr(year_month, 1, 4) ORDER BY year_month
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(24,2)) AS ytd_total
FROM mart"""

ORDERS_WITHOUT_LINES = _over_lines("""
SELECT order_id, count(*) FILTER (WHERE line_id IS NULL) AS rows, count(line_id) > 0 AS has_lines
FROM order_lines GROUP BY order_id HAVING count(*) FILTER (WHERE line_id IS NULL) > 0""")

JOIN_ASOF_PRICE = _over_priced("""
SELECT line_id, order_id, sku, order_date, effective_date, price FROM priced_lines""")

JOIN_PRICE_CANDIDATES = f"""WITH {ORDER_LINES_CTES.strip()},
{PRICE_HISTORY_CTES.strip()}
SELECT o.line_id, o.order_id, o.sku, o.order_date, h.effective_date, h.price
FROM order_lines o LEFT JOIN price_history h ON h.sku = o.sku AND h.effective_date <= o.order_date"""

UNPRICED_LINES = f"""WITH {PRICED_LINES_CTES.strip()},
firsts AS (SELECT sku, min(effective_date) AS first_date FROM price_history WHERE sku IS NOT NULL GROUP BY sku)
SELECT p.line_id, p.order_id, p.sku, p.order_date,
       CASE WHEN p.sku IS NULL THEN 'no_line' WHEN f.first_date IS NULL THEN 'unknown_sku'
            WHEN f.first_date > p.order_date THEN 'before_first_version' ELSE 'null_price' END AS reason
FROM priced_lines p LEFT JOIN firsts f ON f.sku = p.sku WHERE p.price IS NULL"""

PRICE_VALIDITY_INTERVALS = _over_history("""
SELECT sku, effective_date, lead(effective_date) OVER (PARTITION BY sku ORDER BY effective_date) AS valid_to,
       versions
FROM (SELECT sku, effective_date, count(*) AS versions FROM price_history WHERE sku IS NOT NULL GROUP BY ALL)""")

CURRENT_CATALOG = _over_history("""
SELECT product_id, sku, size, price, name, category, components, effective_date FROM (
  SELECT *, max(effective_date) OVER (PARTITION BY sku) AS newest FROM price_history WHERE sku IS NOT NULL)
WHERE effective_date = newest""")

CATALOG_AS_OF_DATE = _over_history("""
SELECT product_id, sku, size, price, name, category, components, effective_date FROM (
  SELECT *, max(effective_date) OVER (PARTITION BY sku) AS newest FROM price_history
  WHERE sku IS NOT NULL AND effective_date <= DATE '2016-01-01')
WHERE effective_date = newest""")

PRICE_CHANGE_LOG = _over_history("""
SELECT sku, effective_date, old_price, new_price, CAST(new_price - old_price AS DECIMAL(5,2)) AS change FROM (
  SELECT sku, effective_date, new_price,
         lag(new_price) OVER (PARTITION BY sku ORDER BY effective_date) AS old_price,
         row_number() OVER (PARTITION BY sku ORDER BY effective_date) AS pos
  FROM (SELECT sku, effective_date, min(price) AS new_price FROM price_history WHERE sku IS NOT NULL GROUP BY ALL))
WHERE pos > 1 AND new_price IS DISTINCT FROM old_price""")

COMPONENT_CATALOG = _over_history("""
SELECT component, count(DISTINCT product_id) AS products, count(DISTINCT sku) AS skus
FROM (SELECT product_id, sku, unnest(string_split(components, ', ')) AS component
      FROM price_history WHERE components IS NOT NULL)
GROUP BY component""")

NORMALIZE_ORDER_KEY = f"SELECT order_id, {_normalize_key('order_id')} AS order_key FROM raw_orders"

CAST_QUANTITY = f"SELECT quantity, {_lenient_int('quantity')} AS quantity_int FROM raw_order_details"

CAST_PRICE = f"SELECT price, {_price('price')} AS price_dec FROM raw_pizzas"

PARSE_ORDER_DATE = f"SELECT date, {_strict_date('date')} AS order_date FROM raw_orders"

SIZE_FROM_SKU = """
SELECT pizza_id, upper(regexp_extract(pizza_id, '[^_]*$')) AS size,
       bool_or(size IS NULL OR size <> upper(regexp_extract(pizza_id, '[^_]*$'))) AS feed_size_differs
FROM raw_pizzas WHERE pizza_id IS NOT NULL GROUP BY pizza_id"""

MAP_SIZE_WEIGHT = f"""
SELECT size, {_weight('size')} AS weight FROM (
  SELECT DISTINCT upper(regexp_extract(pizza_id, '[^_]*$')) AS size FROM raw_pizzas WHERE pizza_id IS NOT NULL)"""

SPLIT_COMPONENTS = """
SELECT ingredients, string_split(ingredients, ', ') AS components
FROM (SELECT DISTINCT ingredients FROM raw_pizza_types WHERE ingredients IS NOT NULL)"""

LATE_ARRIVALS = f"""
SELECT strftime(d, '%Y-%m') AS year_month, CAST(CAST(landed_at AS DATE) - d AS INTEGER) AS lag_days,
       count(*) AS rows, count(DISTINCT order_id) AS distinct_orders
FROM (SELECT order_id, landed_at, {_strict_date('date')} AS d FROM raw_orders) WHERE d IS NOT NULL
GROUP BY ALL"""

PRODUCT_PAIRS = _over_priced("""
SELECT a.name AS name_a, b.name AS name_b, count(*) AS orders
FROM (SELECT DISTINCT order_id, name FROM priced_lines WHERE name IS NOT NULL) a
JOIN (SELECT DISTINCT order_id, name FROM priced_lines WHERE name IS NOT NULL) b
  ON a.order_id = b.order_id AND a.name < b.name
GROUP BY ALL""")

_KEYWORDS = "(VALUES ('orders', 'orders'), ('order_details', 'order_details'), ('pizzas', 'pizzas'), " \
    "('pizza_types', 'pizza_types')) AS k(feed, kw)"

SCAN_BY_KEYWORD = f"SELECT k.feed, l.file_name FROM landing_csv l, {_KEYWORDS} WHERE contains(l.file_name, k.kw)"

CLEAN_ORDER_HEADERS = _over_lines("""
SELECT r.run_at, h.order_id, h.order_date, h.order_time FROM o_runs r JOIN h_clean h ON h.landed_at = r.h_at""")

CLEAN_ORDER_LINES = _over_lines("""
SELECT r.run_at, l.line_id, l.order_id, l.sku, l.quantity FROM o_runs r JOIN l_clean l ON l.landed_at = r.l_at""")

ORPHAN_LINES = _over_lines("""
SELECT r.run_at, l.line_id, l.order_id, l.sku,
       l.order_id IN (SELECT order_id FROM h_clean) AS header_elsewhere
FROM o_runs r JOIN l_clean l ON l.landed_at = r.l_at
WHERE NOT EXISTS (SELECT 1 FROM h_clean h WHERE h.landed_at = r.h_at AND h.order_id = l.order_id)""")

REPLAY_ORDER_BATCH = _over_lines("""
SELECT * FROM order_lines UNION ALL SELECT * FROM order_lines WHERE line_id IS NULL""")

BRONZE_ORDER_FEEDS = """
SELECT 'orders' AS feed, landed_at AS run_at, file_name, NULLIF(order_id, '') AS order_id, NULLIF(date, '') AS date,
       NULLIF(time, '') AS time, CAST(NULL AS VARCHAR) AS order_details_id, CAST(NULL AS VARCHAR) AS pizza_id,
       CAST(NULL AS VARCHAR) AS quantity
FROM raw_orders WHERE contains(file_name, 'orders')
UNION ALL
SELECT 'order_details', landed_at, file_name, NULLIF(order_id, ''), NULL, NULL, NULLIF(order_details_id, ''),
       NULLIF(pizza_id, ''), NULLIF(quantity, '')
FROM raw_order_details WHERE contains(file_name, 'order_details')"""

BRONZE_CATALOG_FEEDS = """
SELECT 'pizzas' AS feed, landed_at AS run_at, file_name, NULLIF(pizza_id, '') AS pizza_id,
       NULLIF(pizza_type_id, '') AS pizza_type_id, NULLIF(size, '') AS size, NULLIF(price, '') AS price,
       CAST(NULL AS VARCHAR) AS name, CAST(NULL AS VARCHAR) AS category, CAST(NULL AS VARCHAR) AS ingredients
FROM raw_pizzas WHERE contains(file_name, 'pizzas')
UNION ALL
SELECT 'pizza_types', landed_at, file_name, NULL, NULLIF(pizza_type_id, ''), NULL, NULL, NULLIF(name, ''),
       NULLIF(category, ''), NULLIF(ingredients, '')
FROM raw_pizza_types WHERE contains(file_name, 'pizza_types')"""

SCAN_OPTIONAL_FEED = f"""WITH {PRICE_HISTORY_CTES.strip()},
s_files AS (SELECT landed_at, string_agg(DISTINCT file_name, ';' ORDER BY file_name) AS f, count(*) AS n
            FROM raw_pizzas WHERE contains(file_name, 'pizzas') GROUP BY landed_at),
p_files AS (SELECT landed_at, string_agg(DISTINCT file_name, ';' ORDER BY file_name) AS f, count(*) AS n
            FROM raw_pizza_types WHERE contains(file_name, 'pizza_types') GROUP BY landed_at)
SELECT r.run_at, s.f AS sku_file, coalesce(s.n, 0) AS sku_rows, p.f AS product_file, coalesce(p.n, 0) AS product_rows
FROM c_runs1 r LEFT JOIN s_files s ON s.landed_at = r.s_at LEFT JOIN p_files p ON p.landed_at = r.p_at"""


def _profile(table: str, cols: list[str], kw: str) -> str:
    missing = " + ".join(f"count(*) FILTER (WHERE {c} IS NULL OR {c} = '')" for c in cols)
    return f"""SELECT '{table}' AS source, t.file_name, t.rows, t.rows - d.n AS repeated_rows, t.missing_fields,
       contains(t.file_name, '{kw}') AS routed
FROM (SELECT file_name, count(*) AS rows, {missing} AS missing_fields FROM {table} GROUP BY file_name) t
JOIN (SELECT file_name, count(*) AS n FROM (SELECT DISTINCT file_name, {', '.join(cols)} FROM {table})
      GROUP BY file_name) d ON d.file_name = t.file_name"""


DATA_QUALITY_BY_FILE = "\nUNION ALL\n".join(
    [
        _profile("raw_orders", ["order_id", "date", "time"], "orders"),
        _profile("raw_order_details", ["order_details_id", "order_id", "pizza_id", "quantity"], "order_details"),
        _profile("raw_pizzas", ["pizza_id", "pizza_type_id", "size", "price"], "pizzas"),
        _profile("raw_pizza_types", ["pizza_type_id", "name", "category", "ingredients"], "pizza_types"),
    ]
)
