"""Reference SQL (DuckDB dialect) for the index variants, over the landing tables.

As in :mod:`.reference_sql`, index values come from explicit pairs of prices.
"""

from __future__ import annotations

from .reference_sql import (BASE_DATE, _ALL, _CLEAN_CATEGORIES, _CLEAN_PRICES, _CLEAN_PRODUCTS, _RESULT_COLS,
                            _indices, _pos_finite, _with)

_GUARDED = """
  CASE WHEN a > 0 AND isfinite(b / a) THEN b / a END AS laspeyres,
  CASE WHEN b > 0 AND isfinite(c / b) THEN c / b END AS paasche,
  CASE WHEN a > 0 AND b > 0 AND b / a > 0 AND c / b > 0 AND isfinite(sqrt(b / a * (c / b))) THEN sqrt(b / a * (c / b)) END AS fisher"""
_PAIR_SUMS = "sum(weight * base_price) AS a, sum(weight * price) AS b, sum(weight * price * price / base_price) AS c"
_LONG = "UNPIVOT {table} ON laspeyres, paasche, fisher INTO NAME index_type VALUE index_value"

CATEGORY_ROLLUP_INDICES = _ALL.replace("WITH ", "WITH RECURSIVE ", 1) + f""",
links AS (SELECT DISTINCT category_id AS x, parent AS c FROM categories WHERE parent IN (SELECT category_id FROM categories)),
closure AS (SELECT c AS x, c FROM links UNION SELECT x, c FROM links
            UNION SELECT closure.x, links.c FROM closure JOIN links ON links.x = closure.c),
rolled AS (SELECT date, closure.c AS category_id, {_PAIR_SUMS} FROM pairs JOIN closure ON closure.x = pairs.category_id GROUP BY ALL),
vals2 AS (SELECT date, category_id, {_GUARDED} FROM rolled),
levels AS (SELECT category_id, min(hierarchy) AS hierarchy, min(category) AS category_name FROM categories GROUP BY ALL)
SELECT date, category_id, category_name, hierarchy, index_type, index_value
FROM ({_LONG.format(table='vals2')}) JOIN levels USING (category_id)"""

CATEGORY_CONTRIBUTIONS = _ALL + """,
own AS (SELECT date, category_id, sum(weight * base_price) AS a, sum(weight * price) AS c FROM pairs GROUP BY ALL)
SELECT date, category_id, coalesce(category_name, '') AS category_name, a / sum(a) OVER d AS base_share, c / sum(a) OVER d AS index_part,
       round((c - a) / sum(a) OVER d, 9) AS contribution
FROM own LEFT JOIN names USING (category_id) WINDOW d AS (PARTITION BY date)"""

HEADLINE_INDEX = _ALL.replace("WITH ", "WITH RECURSIVE ", 1) + """,
nodes AS (SELECT category_id, any_value(parent) AS parent, any_value(weight) AS weight FROM (SELECT DISTINCT category_id, parent, weight FROM categories)
          GROUP BY category_id HAVING count(*) = 1),
shares AS (SELECT category_id, weight AS share FROM nodes WHERE parent = 0 AND weight > 0
           UNION ALL SELECT n.category_id, s.share * n.weight FROM shares s JOIN nodes n ON n.parent = s.category_id WHERE n.weight > 0)
SELECT date, index_type, sum(share * index_value) / sum(share) AS index_value, count(*) AS categories, sum(share) AS covered_share
FROM all_indices JOIN shares USING (category_id) WHERE index_level = 'category' GROUP BY date, index_type"""

CARRIED_FORWARD_INDICES = _ALL + f""",
days AS (SELECT DISTINCT change_date AS date FROM daily WHERE change_date >= DATE '{BASE_DATE}'),
latest AS (SELECT d.date, p.product_id, max(p.date) AS seen FROM days d JOIN pairs p ON p.date <= d.date GROUP BY ALL),
variants AS (SELECT 'limited' AS carry, 7 AS most UNION ALL SELECT 'unlimited', 100000),
filled AS (SELECT carry, l.date, p.category_id, weight, base_price, price FROM latest l JOIN pairs p ON p.product_id = l.product_id AND p.date = l.seen
           JOIN variants ON l.date - l.seen <= most),
sums2 AS (SELECT carry, date, if(grouping(category_id) = 1, 'total', 'category') AS index_level, if(grouping(category_id) = 1, 0, category_id) AS category_id,
                 {_PAIR_SUMS} FROM filled GROUP BY GROUPING SETS ((carry, date), (carry, date, category_id))),
vals2 AS (SELECT carry, date, index_level, category_id, {_GUARDED} FROM sums2)
SELECT carry, date, index_level, category_id, if(index_level = 'total', 'ALL', coalesce(category_name, '')) AS category_name, index_type, index_value,
       DATE '{BASE_DATE}' AS base_date
FROM ({_LONG.format(table='vals2')}) LEFT JOIN names USING (category_id)"""

_CHAINED = _with(_CLEAN_PRICES, _CLEAN_PRODUCTS, _CLEAN_CATEGORIES) + f""",
links AS (SELECT DISTINCT p.dt AS base FROM products p JOIN daily d ON d.product_id = p.product_id AND d.change_date = p.dt WHERE {_pos_finite('weight')}),
numbered AS (SELECT base, row_number() OVER (ORDER BY base) AS k FROM links),
pairs AS (
  SELECT p.dt AS base, c.change_date AS date, c.category_id, p.weight, o.price AS base_price, c.price
  FROM products p JOIN links ON links.base = p.dt JOIN daily o ON o.product_id = p.product_id AND o.change_date = p.dt
  JOIN daily c ON c.product_id = p.product_id AND c.change_date >= p.dt WHERE {_pos_finite('p.weight')}),
sums AS (SELECT base, date, if(grouping(category_id) = 1, 'total', 'category') AS index_level, if(grouping(category_id) = 1, 0, category_id) AS category_id,
                {_PAIR_SUMS} FROM pairs GROUP BY GROUPING SETS ((base, date), (base, date, category_id))),
vals AS (SELECT base, date, index_level, category_id, {_GUARDED} FROM sums),
steps AS ({_LONG.format(table='vals')}),
whole AS (SELECT i.*, (SELECT max(k) FROM numbered WHERE numbered.base < i.date OR numbered.k = 1) AS k FROM steps i),
joined AS (SELECT w.* FROM whole w JOIN numbered n ON n.k = w.k AND n.base = w.base),
ends AS (SELECT s.*, n.k AS link FROM joined s JOIN numbered n ON n.base = s.date WHERE n.k > 1),
reached AS (
  SELECT j.*, coalesce(product(e.index_value), 1) AS chain, count(e.index_value) AS found
  FROM joined j LEFT JOIN ends e ON e.index_level = j.index_level AND e.category_id = j.category_id AND e.index_type = j.index_type AND e.link <= j.k
  GROUP BY ALL),
chained AS (
  SELECT date, index_level, category_id, if(index_level = 'total', 'ALL', coalesce(category_name, '')) AS category_name, index_type, chain * index_value AS index_value,
         (SELECT min(base) FROM links) AS base_date, base AS link_date
  FROM reached LEFT JOIN names USING (category_id) WHERE found = k - 1)"""

CHAINED_INDICES = _CHAINED + " SELECT * FROM chained"

MONTHLY_INFLATION = _CHAINED + """,
months AS (SELECT CAST(date_trunc('month', date) AS DATE) AS month, index_level, category_id, category_name, index_type, count(*) AS days,
                  avg(index_value) AS average_index FROM chained GROUP BY ALL)
SELECT m.*, m.average_index / o.average_index AS month_ratio
FROM months m LEFT JOIN months o ON o.month = CAST(m.month - INTERVAL 1 MONTH AS DATE) AND o.index_level = m.index_level AND o.category_id = m.category_id
  AND o.index_type = m.index_type"""

MULTILATERAL_INDEX = _with(_CLEAN_PRICES) + f""",
q AS (SELECT change_date AS t, product_id AS k, avg(ln(price)) AS v FROM valid GROUP BY ALL),
j AS (SELECT a.t AS s, b.t, avg(b.v - a.v) AS r FROM q a JOIN q b USING (k) GROUP BY ALL)
SELECT y.t AS date, exp(avg(x.r + y.r)) AS index_value, count(*) AS link_dates
FROM j x JOIN j y ON y.s = x.t WHERE x.s = DATE '{BASE_DATE}' GROUP BY y.t"""

_MEDIANS = """
medians AS (SELECT product_id, median(price) AS m FROM valid_all GROUP BY product_id),
valid AS (SELECT v.* FROM valid_all v JOIN medians USING (product_id) WHERE price <= 4 * m AND 4 * price >= m),
daily AS ("""
SCREENED_INDICES = _ALL.replace("valid AS (", "valid_all AS (", 1).replace("\ndaily AS (", _MEDIANS, 1) + f"""
SELECT {_RESULT_COLS} FROM all_indices"""

INDEX_STANDARD_ERRORS = _ALL + f""",
levelled AS (SELECT date, 'total' AS index_level, 0 AS category_id, product_id, weight, base_price, price FROM pairs
             UNION ALL SELECT date, 'category', category_id, product_id, weight, base_price, price FROM pairs),
own AS (SELECT date, index_level, category_id, product_id, {_PAIR_SUMS} FROM levelled GROUP BY ALL),
without AS (SELECT date, index_level, category_id, sum(a) OVER g - a AS a, sum(b) OVER g - b AS b, sum(c) OVER g - c AS c, count(*) OVER g AS n
            FROM own WINDOW g AS (PARTITION BY date, index_level, category_id)),
left_out AS (SELECT date, index_level, category_id, n, b / a AS laspeyres, c / b AS paasche, sqrt(b / a * (c / b)) AS fisher FROM without),
errors AS (SELECT date, index_level, category_id, index_type, any_value(n) AS products, round(sqrt((any_value(n) - 1) * var_pop(index_value)), 9) AS standard_error
           FROM ({_LONG.format(table='(SELECT * FROM left_out WHERE n > 1)')}) GROUP BY ALL)
SELECT date, index_level, category_id, index_type, index_value, coalesce(products, 1) AS products, standard_error
FROM all_indices LEFT JOIN errors USING (date, index_level, category_id, index_type)"""

PRODUCT_HISTORY = _with(_CLEAN_PRODUCTS) + """,
dates AS (SELECT dt, row_number() OVER (ORDER BY dt) AS place, lead(dt) OVER (ORDER BY dt) AS next_dt FROM (SELECT DISTINCT dt FROM products)),
states AS (SELECT DISTINCT ON (product_id, dt) product_id, dt, category_id, name FROM products ORDER BY product_id, dt, category_id, name),
placed AS (SELECT *, lag(place) OVER p IS DISTINCT FROM place - 1 OR lag(category_id) OVER p IS DISTINCT FROM category_id OR lag(name) OVER p IS DISTINCT FROM name AS fresh
           FROM states JOIN dates USING (dt) WINDOW p AS (PARTITION BY product_id ORDER BY dt)),
runs AS (SELECT *, sum(fresh::INT) OVER (PARTITION BY product_id ORDER BY dt) AS run FROM placed)
SELECT product_id, category_id, name, min(dt) AS valid_from,
       nullif(max(coalesce(next_dt, DATE '9999-12-31')), DATE '9999-12-31') AS valid_to, count(*) AS snapshots
FROM runs GROUP BY product_id, category_id, name, run"""

INDEX_REVISIONS = _ALL + f""",
lags AS (SELECT unnest([1, 2, 7, 14]) AS lag_days),
arrived AS (SELECT valid.*, arrived_at FROM valid JOIN loaded USING (file_id) WHERE change_date >= DATE '{BASE_DATE}'),
early AS (SELECT lag_days, change_date AS date, product_id, category_id, exp(avg(ln(price))) AS price
          FROM arrived, lags WHERE arrived_at < change_date + lag_days GROUP BY ALL),
early_base AS (SELECT lag_days, date, product_id, category_id, exp(avg(ln(price))) AS base_price
               FROM arrived, (SELECT DISTINCT lag_days, date FROM early)
               WHERE change_date = DATE '{BASE_DATE}' AND arrived_at < date + lag_days GROUP BY ALL),
early_pairs AS (SELECT e.*, base_price, weight FROM early e JOIN basket USING (product_id)
                JOIN early_base b ON b.lag_days = e.lag_days AND b.date = e.date AND b.product_id = e.product_id),
early_sums AS (SELECT lag_days, date, if(grouping(category_id) = 1, 'total', 'category') AS index_level,
                      if(grouping(category_id) = 1, 0, category_id) AS category_id, {_PAIR_SUMS}
               FROM early_pairs GROUP BY GROUPING SETS ((lag_days, date), (lag_days, date, category_id))),
early_values AS (SELECT lag_days, date, index_level, category_id, {_GUARDED} FROM early_sums),
early_long AS ({_LONG.format(table='early_values')})
SELECT lag_days, date, index_level, category_id, index_type, e.index_value AS first_value, a.index_value AS final_value,
       round(a.index_value - e.index_value, 9) AS revision
FROM (all_indices CROSS JOIN lags) a LEFT JOIN early_long e USING (lag_days, date, index_level, category_id, index_type)"""
