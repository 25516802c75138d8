"""Reference SQL (DuckDB dialect) for the queries, used by the tests.

Each constant states, in plain SQL over the four landing tables registered
as views (``category_feed``, ``product_snapshots``, ``price_files``,
``price_lines``), what the Spark query of the same name returns.  The SQL is
written independently of the Spark code: the index values come from the
explicit matched sample (every pair materialised), not from the per-product
reduction the Spark plan uses.
"""

from __future__ import annotations

BASE_DATE = "2025-05-17"
ALT_BASE_DATE = "2025-01-01"
SLICE_CATEGORY = 10101
REPLACED_DATE = "2025-06-10"

# Same white space set as the Spark cleaning (see basketindex.functions.text).
_WS = (r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
       r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")
_TOKENS = "('', 'null', 'NULL', 'None', 'none', 'nan', 'NaN', 'NAN', 'NA', '#N/A')"
_INT = r"^[+-]?[0-9]+$"
_DEC = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _trim(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _present_of_trimmed(t: str) -> str:
    return f"(CASE WHEN {t} IN {_TOKENS} THEN NULL ELSE {t} END)"


def _present_cells(cols, source: str, keep: str = "*") -> str:
    """SELECT of ``keep`` plus ``<c>_p`` = trimmed cell or NULL for missing."""
    trimmed = ", ".join(f"{_trim(c)} AS {c}_t" for c in cols)
    present = ", ".join(f"{_present_of_trimmed(c + '_t')} AS {c}_p" for c in cols)
    return f"SELECT {keep}, {present} FROM (SELECT *, {trimmed} FROM {source})"


def _numtext(p: str) -> str:
    ascii_digits = f"translate({p}, '０１２３４５６７８９', '0123456789')"
    once = f"regexp_replace({ascii_digits}, '([0-9])_([0-9])', '\\1\\2', 'g')"
    return f"regexp_replace({once}, '([0-9])_([0-9])', '\\1\\2', 'g')"


def _long(n: str) -> str:
    """Integer value of a normalised number text column ``n``."""
    d = f"TRY_CAST({n} AS DOUBLE)"
    return (f"(CASE WHEN regexp_matches({n}, '{_INT}') AND TRY_CAST({n} AS BIGINT) IS NOT NULL "
            f"THEN TRY_CAST({n} AS BIGINT) "
            f"WHEN regexp_matches({n}, '{_DEC}') AND isfinite({d}) "
            f"AND trunc({d}) >= -9223372036854775808.0 AND trunc({d}) < 9223372036854775808.0 "
            f"THEN CAST(trunc({d}) AS BIGINT) END)")


def _double(n: str) -> str:
    """Finite double value of a normalised number text column ``n``."""
    d = f"TRY_CAST({n} AS DOUBLE)"
    return f"(CASE WHEN regexp_matches({n}, '{_DEC}') AND isfinite({d}) THEN {d} END)"


def _ymd(y: str, m: str, d: str) -> str:
    return (f"(CASE WHEN {y} <> '0000' THEN TRY_CAST(lpad({y}, 4, '0') || '-' || lpad({m}, 2, '0') "
            f"|| '-' || lpad({d}, 2, '0') AS DATE) END)")


_Y, _M, _D = "([0-9]{4})", "([0-9]{1,2})", "([0-9]{1,2})"
_TIME = "([01]?[0-9]|2[0-3]):([0-5]?[0-9]):([0-5]?[0-9])"
_ISO_TIME = r"[T ]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?"
_ISO_ZONE = "(Z|[+-][0-9]{2}(:?[0-9]{2})?)?"
_DATE_LAYOUTS = (
    ("^" + _Y + "-" + _M + "-" + _D + "$", 1, 2, 3),
    ("^" + _Y + "/" + _M + "/" + _D + "$", 1, 2, 3),
    ("^([0-9]{4})([0-9]{2})([0-9]{2})$", 1, 2, 3),
    ("^" + _Y + "-" + _M + "-" + _D + " " + _TIME + "$", 1, 2, 3),
    ("^" + _Y + "/" + _M + "/" + _D + " " + _TIME + "$", 1, 2, 3),
    ("^" + _Y + r"\." + _M + r"\." + _D + "$", 1, 2, 3),
    ("^([0-9]{4})$", 1, None, None),
    ("^([0-9]{4})-([0-9]{2})$", 1, 2, None),
    ("^([0-9]{4})-([0-9]{2})-([0-9]{2})(" + _ISO_TIME + _ISO_ZONE + ")?$", 1, 2, 3),
    ("^" + _M + "/" + _D + "/" + _Y + "$", 3, 1, 2),
    ("^" + _D + "/" + _M + "/" + _Y + "$", 3, 2, 1),
    ("^(?i)([a-z]{3}) ([0-9]{1,2}), ([0-9]{4})$", 3, 0, 2),
)
_MONTHS = "['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec']"


def _date(t: str) -> str:
    """Date of a present (trimmed, non-token) text column ``t``."""
    branches = []
    for pat, yg, mg, dg in _DATE_LAYOUTS:
        y = f"regexp_extract({t}, '{pat}', {yg})"
        if mg is None:
            m = "'1'"
        elif mg == 0:
            pos = f"list_position({_MONTHS}, lower(regexp_extract({t}, '{pat}', 1)))"
            m = f"CAST({pos} AS VARCHAR)"
        else:
            m = f"regexp_extract({t}, '{pat}', {mg})"
        d = "'1'" if dg is None else f"regexp_extract({t}, '{pat}', {dg})"
        v = _ymd(y, m, d)
        branches.append(f"WHEN regexp_matches({t}, '{pat}') AND {v} IS NOT NULL THEN {v}")
    return "(CASE " + " ".join(branches) + " END)"


def _pos_finite(x: str) -> str:
    return f"({x} IS NOT NULL AND isfinite({x}) AND {x} > 0)"


# --- shared CTEs ----------------------------------------------------------

_FILES = """
files_ranked AS (
  SELECT file_id, path, arrived_at, encoding, header,
         row_number() OVER (PARTITION BY path ORDER BY arrived_at, file_id) AS rk
  FROM price_files),
selected AS (
  SELECT file_id, path,
         (path LIKE '%.csv' AND rk = 1) AS loaded,
         CASE WHEN NOT path LIKE '%.csv' THEN 'not_csv' WHEN rk = 1 THEN 'loaded'
              ELSE 'redelivery' END AS reason
  FROM files_ranked),
loaded AS (SELECT f.* FROM files_ranked f JOIN selected s USING (file_id) WHERE s.loaded),
lines AS (
  SELECT DISTINCT ON (l.file_id, l.line_no) l.*, f.path AS source_path
  FROM price_lines l JOIN loaded f USING (file_id))""" + f""",
line_cells AS ({_present_cells(("product_id", "category_id", "name", "price", "change_date"),
                               "lines")}),
line_nums AS (
  SELECT *, {_numtext('product_id_p')} AS product_id_n,
         {_numtext('category_id_p')} AS category_id_n, {_numtext('price_p')} AS price_n
  FROM line_cells)"""

_CLEAN_PRICES = _FILES + f""",
typed AS (
  SELECT file_id, line_no,
         coalesce({_long('product_id_n')}, 0) AS product_id,
         coalesce({_long('category_id_n')}, 0) AS category_id,
         coalesce(name_p, '') AS name,
         {_double('price_n')} AS price,
         {_date('change_date_p')} AS change_date,
         source_path
  FROM line_nums),
clean_prices AS (SELECT * FROM typed WHERE product_id > 0 AND change_date IS NOT NULL),
valid AS (SELECT * FROM clean_prices WHERE {_pos_finite('price')}),
daily AS (
  SELECT change_date, product_id, category_id, exp(avg(ln(price))) AS price,
         count(*) AS observations
  FROM valid GROUP BY change_date, product_id, category_id)"""

_PRODUCT_CELLS = ("product_id", "category_id", "name", "weight", "price", "change_count")
_CLEAN_PRODUCTS = f"""
product_cells AS ({_present_cells(_PRODUCT_CELLS, "product_snapshots", "dt")}),
product_nums AS (
  SELECT *, {_numtext('product_id_p')} AS product_id_n, {_numtext('category_id_p')} AS category_id_n,
         {_numtext('weight_p')} AS weight_n, {_numtext('price_p')} AS price_n,
         {_numtext('change_count_p')} AS change_count_n
  FROM product_cells),
clean_products AS (
  SELECT coalesce({_long('product_id_n')}, 0) AS product_id,
         coalesce({_long('category_id_n')}, 0) AS category_id,
         coalesce(name_p, '') AS name,
         coalesce({_double('weight_n')}, 0.0) AS weight,
         {_double('price_n')} AS price,
         coalesce({_long('change_count_n')}, 0) AS change_count,
         dt
  FROM product_nums),
products AS (SELECT * FROM clean_products WHERE product_id > 0)"""

_CATEGORY_CELLS = ("category_id", "category", "hierarchy", "weight", "price", "parent")
_CLEAN_CATEGORIES = f"""
category_cells AS ({_present_cells(_CATEGORY_CELLS, "category_feed", "1 AS one")}),
category_nums AS (
  SELECT *, {_numtext('category_id_p')} AS category_id_n, {_numtext('hierarchy_p')} AS hierarchy_n,
         {_numtext('weight_p')} AS weight_n, {_numtext('price_p')} AS price_n,
         {_numtext('parent_p')} AS parent_n
  FROM category_cells),
clean_categories_all AS (
  SELECT coalesce({_long('category_id_n')}, 0) AS category_id,
         coalesce(category_p, '') AS category,
         CAST(coalesce({_long('hierarchy_n')}, 0) AS INTEGER) AS hierarchy,
         coalesce({_double('weight_n')}, 0.0) AS weight,
         {_double('price_n')} AS price,
         {_long('parent_n')} AS parent
  FROM category_nums),
categories AS (SELECT * FROM clean_categories_all WHERE category_id > 0),
names AS (SELECT category_id, min(category) AS category_name FROM categories GROUP BY category_id)"""


def _indices(base: str) -> str:
    return f""",
basket AS (
  SELECT product_id, weight FROM products
  WHERE dt = DATE '{base}' AND {_pos_finite('weight')}),
pairs AS (
  SELECT c.change_date AS date, c.product_id, c.category_id, k.weight,
         b.price AS base_price, c.price
  FROM daily c
  JOIN basket k ON k.product_id = c.product_id
  JOIN daily b ON b.product_id = c.product_id AND b.change_date = DATE '{base}'
  WHERE c.change_date >= DATE '{base}'),
sums AS (
  SELECT date,
         CASE WHEN grouping(category_id) = 1 THEN 'total' ELSE 'category' END AS index_level,
         CASE WHEN grouping(category_id) = 1 THEN 0 ELSE category_id END AS category_id,
         sum(weight * base_price) AS a, sum(weight * price) AS b,
         sum(weight * price * price / base_price) AS c,
         count(*) AS pairs, count(DISTINCT product_id) AS products
  FROM pairs GROUP BY GROUPING SETS ((date), (date, category_id))),
ratios AS (
  SELECT *, CASE WHEN a > 0 THEN b / a END AS l, CASE WHEN b > 0 THEN c / b END AS p FROM sums),
vals AS (
  SELECT date, index_level, category_id,
         CASE WHEN l IS NOT NULL AND isfinite(l) THEN l END AS laspeyres,
         CASE WHEN p IS NOT NULL AND isfinite(p) THEN p END AS paasche,
         CASE WHEN l > 0 AND p > 0 AND isfinite(sqrt(l * p)) THEN sqrt(l * p) END AS fisher
  FROM ratios),
named AS (
  SELECT v.*, CASE WHEN index_level = 'total' THEN 'ALL'
                   ELSE coalesce(n.category_name, '') END AS category_name
  FROM vals v LEFT JOIN names n
    ON v.index_level = 'category' AND n.category_id = v.category_id),
all_indices AS (
  SELECT date, index_level, category_id, category_name, 'laspeyres' AS index_type,
         laspeyres AS index_value, DATE '{base}' AS base_date FROM named WHERE laspeyres IS NOT NULL
  UNION ALL
  SELECT date, index_level, category_id, category_name, 'paasche', paasche, DATE '{base}'
  FROM named WHERE paasche IS NOT NULL
  UNION ALL
  SELECT date, index_level, category_id, category_name, 'fisher', fisher, DATE '{base}'
  FROM named WHERE fisher IS NOT NULL)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(p.strip().rstrip(",") if i == 0 else p.strip().lstrip(",")
                              for i, p in enumerate(parts))


_ALL = _with(_CLEAN_PRICES, _CLEAN_PRODUCTS, _CLEAN_CATEGORIES + _indices(BASE_DATE))
_RESULT_COLS = "date, index_level, category_id, category_name, index_type, index_value, base_date"

# --- cleaning -------------------------------------------------------------

CONFORMED_PRICE_LINES = _with(_FILES) + """
SELECT file_id, line_no, coalesce(product_id, '') AS product_id,
       coalesce(category_id, '') AS category_id, coalesce(name, '') AS name,
       coalesce(price, '') AS price, coalesce(change_date, '') AS change_date
FROM lines"""

CLEANED_NAMES = _with(_FILES) + f"""
SELECT file_id, line_no, coalesce(name_p, '') AS name_clean FROM line_cells"""

COERCED_PRODUCT_IDS = _with(_FILES) + f"""
SELECT file_id, line_no, coalesce({_long('product_id_n')}, 0) AS value_or_zero,
       {_long('product_id_n')} AS value_or_null FROM line_nums"""

COERCED_PRICES = _with(_FILES) + f"""
SELECT file_id, line_no, coalesce({_double('price_n')}, 0.0) AS value_or_zero,
       {_double('price_n')} AS value_or_null FROM line_nums"""

COERCED_CHANGE_DATES = _with(_FILES) + f"""
SELECT file_id, line_no, {_date('change_date_p')} AS value FROM line_cells"""

CLEAN_CATEGORIES = _with(_CLEAN_CATEGORIES) + """
SELECT category_id, category, hierarchy, weight, price, parent FROM categories"""

CLEAN_PRODUCTS = _with(_CLEAN_PRODUCTS) + """
SELECT product_id, category_id, name, weight, price, change_count, dt FROM products"""

CLEAN_PRICES = _with(_CLEAN_PRICES) + """
SELECT file_id, line_no, product_id, category_id, name, price, change_date, source_path
FROM clean_prices"""

REJECTED_PRICE_LINES = _with(_CLEAN_PRICES) + """
SELECT file_id, line_no,
       CASE WHEN t.product_id <= 0 THEN 'bad_product_id' ELSE 'bad_change_date' END AS reason,
       l.product_id AS product_id_text, l.change_date AS change_date_text, t.source_path
FROM typed t JOIN lines l USING (file_id, line_no)
WHERE t.product_id <= 0 OR t.change_date IS NULL"""

SNAPSHOT_DUPLICATES = _with(_CLEAN_PRODUCTS) + """
SELECT dt, product_id, count(*) AS listings, count(DISTINCT weight) AS distinct_weights,
       sum(weight) AS total_weight
FROM products GROUP BY dt, product_id HAVING count(*) > 1"""

PRICE_FILE_SELECTION = _with(_FILES) + """
SELECT file_id, path, loaded, reason FROM selected"""

_LOAD_REPORT = f""",
first_dated AS (
  SELECT file_id, arg_min(d, line_no) AS first_date FROM (
    SELECT file_id, line_no, {_date('change_date_p')} AS d FROM line_cells) WHERE d IS NOT NULL
  GROUP BY file_id),
kept AS (SELECT file_id, count(*) AS kept_rows FROM clean_prices GROUP BY file_id),
named_date AS (
  SELECT file_id, path,
         regexp_extract(regexp_extract(path, '([^/]*)$', 1), '([0-9]{{8}})', 1) AS digits
  FROM loaded),
dated AS (
  SELECT n.file_id, n.path, coalesce(k.kept_rows, 0) AS kept_rows,
         coalesce(f.first_date,
                  CASE WHEN n.digits <> '' THEN TRY_CAST(try_strptime(n.digits, '%Y%m%d') AS DATE) END)
           AS business_date
  FROM named_date n LEFT JOIN kept k USING (file_id) LEFT JOIN first_dated f USING (file_id)),
report AS (SELECT *, business_date IS NULL AS skipped FROM dated)"""

PRICE_LOAD_REPORT = _with(_CLEAN_PRICES) + _LOAD_REPORT + """
SELECT file_id, path, kept_rows, business_date, skipped FROM report"""

# --- prices ---------------------------------------------------------------

VALID_PRICES = _with(_CLEAN_PRICES) + """
SELECT file_id, line_no, product_id, category_id, change_date, price FROM valid"""

PRICE_DATE_RANGE = _with(_CLEAN_PRICES) + """
SELECT min(change_date) AS min_date, max(change_date) AS max_date FROM valid"""

DAILY_GEOMETRIC_PRICE = _with(_CLEAN_PRICES) + """
SELECT change_date, product_id, category_id, price, observations FROM daily"""

PRODUCT_CATEGORY_CONFLICTS = _with(_CLEAN_PRICES) + """
SELECT change_date, product_id, count(DISTINCT category_id) AS categories,
       list_sort(list(DISTINCT category_id)) AS category_ids
FROM valid GROUP BY change_date, product_id HAVING count(DISTINCT category_id) > 1"""

BASE_BASKET = _with(_CLEAN_PRODUCTS) + f"""
SELECT product_id, weight FROM products
WHERE dt = DATE '{BASE_DATE}' AND {_pos_finite('weight')}"""

MATCHED_SAMPLE = _ALL + """
SELECT date, product_id, category_id, weight, base_price, price FROM pairs"""

MATCHED_COVERAGE = _ALL + """
SELECT date, index_level, category_id, products, pairs FROM sums
WHERE (date, index_level, category_id) IN (SELECT DISTINCT date, index_level, category_id FROM all_indices)"""

DEGENERATE_GUARDS = _ALL + """,
reasons AS (
  SELECT date, index_level, category_id, 'laspeyres' AS index_type,
         CASE WHEN NOT coalesce(a > 0, false) THEN 'denominator'
              WHEN l IS NULL OR NOT isfinite(l) THEN 'not_finite' END AS reason FROM ratios
  UNION ALL
  SELECT date, index_level, category_id, 'paasche',
         CASE WHEN NOT coalesce(b > 0, false) THEN 'denominator'
              WHEN p IS NULL OR NOT isfinite(p) THEN 'not_finite' END FROM ratios
  UNION ALL
  SELECT date, index_level, category_id, 'fisher',
         CASE WHEN NOT coalesce(a > 0 AND b > 0, false) THEN 'denominator'
              WHEN NOT coalesce(l > 0 AND p > 0, false) THEN 'nonpositive'
              WHEN NOT isfinite(sqrt(l * p)) THEN 'not_finite' END FROM ratios)
SELECT date, index_level, category_id, index_type, reason FROM reasons WHERE reason IS NOT NULL"""

# --- indices --------------------------------------------------------------


def _one_index(level: str, index_type: str) -> str:
    return _ALL + f"""
SELECT date, category_id, category_name, index_value FROM all_indices
WHERE index_level = '{level}' AND index_type = '{index_type}'"""


LASPEYRES_TOTAL = _one_index("total", "laspeyres")
PAASCHE_TOTAL = _one_index("total", "paasche")
FISHER_TOTAL = _one_index("total", "fisher")
LASPEYRES_CATEGORY = _one_index("category", "laspeyres")
PAASCHE_CATEGORY = _one_index("category", "paasche")
FISHER_CATEGORY = _one_index("category", "fisher")

ALL_INDICES = _ALL + f"""
SELECT {_RESULT_COLS} FROM all_indices"""

FISHER_FROM_STORED = _ALL + """
SELECT date, index_level, category_id, base_date, index_value FROM all_indices
WHERE index_type = 'fisher'"""

INDEX_ORDER_VIOLATIONS = _ALL + """,
wide AS (
  SELECT date, index_level, category_id,
         max(CASE WHEN index_type = 'laspeyres' THEN index_value END) AS laspeyres,
         max(CASE WHEN index_type = 'paasche' THEN index_value END) AS paasche,
         max(CASE WHEN index_type = 'fisher' THEN index_value END) AS fisher
  FROM all_indices GROUP BY date, index_level, category_id)
SELECT * FROM wide
WHERE laspeyres IS NOT NULL AND paasche IS NOT NULL AND fisher IS NOT NULL
  AND (paasche < fisher * (1 - 1e-12) OR fisher < laspeyres * (1 - 1e-12))"""

# --- base date ------------------------------------------------------------

RESOLVED_BASE_DATES = _with(_CLEAN_PRICES, _CLEAN_PRODUCTS) + f""",
weighted AS (SELECT dt, count(DISTINCT product_id) AS n FROM products
             WHERE {_pos_finite('weight')} GROUP BY dt),
priced AS (SELECT change_date, count(DISTINCT product_id) AS n FROM valid GROUP BY change_date),
req AS (SELECT DATE '{BASE_DATE}' AS r UNION ALL SELECT DATE '{ALT_BASE_DATE}'),
step1 AS (
  SELECT r,
         CASE WHEN (SELECT count(*) FROM valid) = 0 THEN r
              WHEN coalesce((SELECT n FROM weighted WHERE dt = r), 0) > 0 THEN r
              ELSE coalesce((SELECT min(dt) FROM weighted), r) END AS b1,
         (SELECT count(*) FROM valid) = 0 AS no_prices,
         coalesce((SELECT n FROM weighted WHERE dt = r), 0) = 0
           AND (SELECT min(dt) FROM weighted) IS NULL AS no_weights
  FROM req),
step2 AS (
  SELECT r, CASE WHEN no_prices OR no_weights THEN b1
                 WHEN coalesce((SELECT n FROM priced WHERE change_date = b1), 0) > 0 THEN b1
                 ELSE (SELECT min(change_date) FROM valid) END AS b2
  FROM step1)
SELECT r AS requested_base, b2 AS resolved_base,
       coalesce((SELECT n FROM weighted WHERE dt = b2), 0) AS weight_products,
       coalesce((SELECT n FROM priced WHERE change_date = b2), 0) AS priced_products,
       coalesce((SELECT n FROM weighted WHERE dt = b2), 0) > 0
         AND coalesce((SELECT n FROM priced WHERE change_date = b2), 0) > 0 AS usable
FROM step2"""

# --- reports over the stored result ---------------------------------------

RESULT_SUMMARY = _ALL + """
SELECT count(*) AS rows, count(DISTINCT date) AS dates FROM all_indices"""

RESULT_DATE_RANGE = _ALL + """
SELECT min(date) AS min_date, max(date) AS max_date FROM all_indices"""

TYPE_COUNTS = _ALL + """
SELECT index_type, count(*) AS rows FROM all_indices WHERE index_level = 'total'
GROUP BY index_type"""

AVAILABLE_CATEGORIES = _ALL + """
SELECT DISTINCT category_id, category_name FROM all_indices WHERE index_level = 'category'"""

RESULT_SLICE = _ALL + f"""
SELECT {_RESULT_COLS} FROM all_indices
WHERE index_level = 'category' AND category_id = {SLICE_CATEGORY}
  AND date BETWEEN DATE '2025-05-20' AND DATE '2025-06-10'
  AND index_type IN ('laspeyres', 'fisher')"""


def _trend(level: str, category: int) -> str:
    return _ALL + f"""
SELECT date, category_id, category_name,
       max(CASE WHEN index_type = 'laspeyres' THEN index_value END) AS laspeyres,
       max(CASE WHEN index_type = 'paasche' THEN index_value END) AS paasche,
       max(CASE WHEN index_type = 'fisher' THEN index_value END) AS fisher,
       base_date
FROM all_indices WHERE index_level = '{level}' AND category_id = {category}
GROUP BY date, category_id, category_name, base_date"""


TOTAL_TREND_TABLE = _trend("total", 0)
CATEGORY_TREND_TABLE = _trend("category", SLICE_CATEGORY)

TOP_CATEGORIES = _ALL + """,
fisher_cat AS (SELECT * FROM all_indices WHERE index_level = 'category' AND index_type = 'fisher'),
latest AS (SELECT * FROM fisher_cat WHERE date = (SELECT max(date) FROM fisher_cat))
SELECT CAST(rank AS INTEGER) AS rank, category_id, category_name, index_value FROM (
  SELECT row_number() OVER (ORDER BY index_value DESC, category_id) AS rank, *
  FROM latest) WHERE rank <= 5"""

CATEGORY_COMPARISON = _ALL + """,
fisher_cat AS (SELECT * FROM all_indices WHERE index_level = 'category' AND index_type = 'fisher'),
latest AS (SELECT * FROM fisher_cat WHERE date = (SELECT max(date) FROM fisher_cat)),
top AS (SELECT category_id FROM (
  SELECT category_id, row_number() OVER (ORDER BY index_value DESC, category_id) AS rank
  FROM latest) WHERE rank <= 5)
SELECT date, category_id, index_value FROM fisher_cat WHERE category_id IN (SELECT category_id FROM top)"""

RESULT_PREVIEW = _ALL + f"""
SELECT {_RESULT_COLS} FROM all_indices
ORDER BY date, index_level, category_id, index_type LIMIT 100"""

TOTAL_SERIES = _ALL + """
SELECT date, index_value FROM all_indices
WHERE index_level = 'total' AND index_type = 'fisher'"""

CATEGORY_SERIES = _ALL + f"""
SELECT date, index_value FROM all_indices
WHERE index_level = 'category' AND category_id = {SLICE_CATEGORY} AND index_type = 'fisher'"""

SERIES_HEAD_TAIL = _ALL + """,
series AS (SELECT date, index_value FROM all_indices
           WHERE index_level = 'total' AND index_type = 'fisher')
SELECT 'head' AS part, * FROM (SELECT * FROM series ORDER BY date LIMIT 5)
UNION ALL
SELECT 'tail' AS part, * FROM (SELECT * FROM series ORDER BY date DESC LIMIT 5)"""

# --- stored tables --------------------------------------------------------

COMPUTE_INDICES_FOR_DATE = _ALL + f"""
SELECT {_RESULT_COLS} FROM all_indices WHERE date = DATE '{REPLACED_DATE}'"""

COMPUTE_LATEST = _ALL + f"""
SELECT {_RESULT_COLS} FROM all_indices WHERE date = (SELECT max(change_date) FROM valid)"""

REPLACED_RESULT_DATE = _ALL + f"""
SELECT {_RESULT_COLS} FROM all_indices WHERE date <> DATE '{REPLACED_DATE}'"""

IMPORTED_TABLE_COUNTS = _with(_CLEAN_PRICES, _CLEAN_PRODUCTS, _CLEAN_CATEGORIES) + """
SELECT 'category' AS table_name, count(*) AS rows FROM categories
UNION ALL SELECT 'product_full', count(*) FROM products
UNION ALL SELECT 'product_price', count(*) FROM clean_prices"""

VERIFIED_COUNTS = _with(_CLEAN_PRICES, _CLEAN_PRODUCTS, _CLEAN_CATEGORIES) + """
SELECT 'category' AS table_name, count(*) AS row_count FROM categories
UNION ALL SELECT 'product_full', count(*) FROM products
UNION ALL SELECT 'product_price', count(*) FROM clean_prices
UNION ALL SELECT 'index_result', 0"""

FULL_JOB_COUNTS = _ALL + """
SELECT 'category' AS name, count(*) AS value FROM categories
UNION ALL SELECT 'product_full', count(*) FROM products
UNION ALL SELECT 'product_price', count(*) FROM clean_prices
UNION ALL SELECT 'index_result', count(*) FROM all_indices
UNION ALL SELECT 'index_result_dates', count(DISTINCT date) FROM all_indices"""

IMPORTED_SNAPSHOT = _with(_CLEAN_PRODUCTS) + f"""
SELECT product_id, category_id, name, weight, price, change_count, dt FROM products
WHERE dt = DATE '{BASE_DATE}'"""

IMPORTED_PRICES_SUMMARY = _with(_CLEAN_PRICES) + _LOAD_REPORT + """
SELECT (SELECT count(*) FROM clean_prices) AS total_rows,
       (SELECT arg_max(business_date, path) FROM report WHERE business_date IS NOT NULL) AS last_date"""

IMPORTED_PRICES_FOR_DATE = _with(_CLEAN_PRICES) + _LOAD_REPORT + """
SELECT kept_rows AS total_rows, business_date AS last_date FROM report
WHERE path = 'daily_price/daily_prices_20250517.csv'"""

RECOMPUTED_LATE_DATES = _with(_CLEAN_PRICES) + f"""
SELECT DISTINCT change_date AS date FROM valid
WHERE change_date >= DATE '{BASE_DATE}'
  AND source_path IN (SELECT path FROM price_files WHERE path LIKE '%.csv' GROUP BY path
                      HAVING min(arrived_at) >= TIMESTAMP '2025-06-15 00:00:00')"""
