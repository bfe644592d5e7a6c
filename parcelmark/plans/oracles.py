"""Reference SQL (DuckDB dialect) for the queries, as top-level constants.

Each constant computes one query's result from the raw tables alone, with
the raw tables registered as views under their own names. They restate the
rules independently of the Spark code, and tests compare the two. The shared
pieces (cleaned prices, companies, returns and sales) are the first CTEs of
every statement that needs them.
"""

from __future__ import annotations


def rnd(expr: str, places: int) -> str:
    """Half-away-from-zero rounding, written as the same IEEE arithmetic Spark runs."""
    scale = float(10**places)
    core = f"sign({expr}) * floor(abs({expr}) * {scale} + 0.5) / {scale}"
    return f"(CASE WHEN {core} = 0 THEN 0.0 ELSE {core} END)"


NUM = r"'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)'"


def num(expr: str, commas: bool = False) -> str:
    t = f"regexp_replace({expr}, '[,\\s]', '', 'g')" if commas else \
        f"regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')"
    return f"(CASE WHEN regexp_full_match({t}, {NUM}) THEN CAST({t} AS DOUBLE) END)"


BOROUGH = ("CASE {c} WHEN 1 THEN 'Manhattan' WHEN 2 THEN 'Bronx' WHEN 3 THEN 'Brooklyn' "
           "WHEN 4 THEN 'Queens' WHEN 5 THEN 'Staten Island' END")

PRICES = """prices AS (
  SELECT upper(split_part(source_file, '.us.txt', 1)) AS ticker, bar_date AS date,
         open, high, low, close, CAST(volume AS BIGINT) AS volume
  FROM price_bars WHERE bar_date BETWEEN DATE '2016-09-01' AND DATE '2017-08-31')"""

COMPANIES = """companies AS (
  SELECT symbol AS ticker, name, sector, sector AS industry, market_cap,
         CASE WHEN lower(regexp_replace(hq_city, '^\\s+|\\s+$', '', 'g')) = 'new york' THEN 1 ELSE 0 END
           AS is_nyc_hq
  FROM issuers WHERE symbol IN (SELECT ticker FROM prices))"""

RETURNS = """returns AS (
  SELECT ticker, date,
         close / nullif(lag(close) OVER (PARTITION BY ticker ORDER BY date), 0) - 1 AS daily_return,
         CASE WHEN count(*) OVER w7 = 7 THEN avg(close) OVER w7 END AS ma_7,
         CASE WHEN count(*) OVER w30 = 30 THEN avg(close) OVER w30 END AS ma_30
  FROM prices
  WINDOW w7 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
         w30 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW))"""

SALES = f"""numbered AS (SELECT *, row_number() OVER () AS sale_id FROM rolling_sales),
coerced AS (
  SELECT sale_id, borough AS borough_code, block, lot, neighborhood, building_class_category,
         {num('sale_price')} AS sale_price, {num('gross_square_feet')} AS gross_sqft,
         year_built, sale_date AS sale_date_text
  FROM numbered),
deduped AS (
  SELECT * FROM coerced WHERE sale_price >= 10000 AND gross_sqft > 0
  QUALIFY row_number() OVER (PARTITION BY borough_code, block, lot, sale_date_text, sale_price
                             ORDER BY sale_id) = 1),
sales AS (
  SELECT CAST(sale_id AS BIGINT) AS sale_id, {BOROUGH.format(c='borough_code')} AS borough,
         block, lot,
         regexp_replace(neighborhood, '^\\s+|\\s+$', '', 'g') AS neighborhood,
         regexp_replace(building_class_category, '^\\s+|\\s+$', '', 'g') AS building_class_category,
         sale_price, CAST(try_strptime(sale_date_text, '%Y-%m-%d %H:%M:%S') AS DATE) AS sale_date,
         gross_sqft, year_built
  FROM deduped)"""


def with_(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


PSF = "sale_price / nullif(gross_sqft, 0)"

INDEX_COMPARISON = with_(PRICES, SALES, f"""b AS (
  SELECT strftime(date, '%Y-%m') AS month, avg(close) AS v FROM prices
  WHERE ticker IN ('QXR', 'ZVT', 'JQP') GROUP BY 1),
p AS (SELECT strftime(sale_date, '%Y-%m') AS month, avg({PSF}) AS v FROM sales
      WHERE sale_date IS NOT NULL GROUP BY 1),
bi AS (SELECT month, 100 * v / nullif(first(v ORDER BY month) OVER (), 0) AS i FROM b),
pi AS (SELECT month, 100 * v / nullif(first(v ORDER BY month) OVER (), 0) AS i FROM p)""") + f"""
SELECT bi.month, {rnd('bi.i', 1)} AS reit_index, {rnd('pi.i', 1)} AS property_index,
       {rnd('pi.i - bi.i', 1)} AS gap
FROM bi JOIN pi USING (month) ORDER BY month"""

SALES_DROP_REASONS = f"""WITH c AS (SELECT {num('sale_price')} AS p, {num('gross_square_feet')} AS a
                                   FROM rolling_sales),
r AS (SELECT count(*) AS n,
             count(*) FILTER (WHERE p IS NULL) AS r0, count(*) FILTER (WHERE p = 0) AS r1,
             count(*) FILTER (WHERE p > 0 AND p < 10000) AS r2,
             count(*) FILTER (WHERE a IS NULL OR a = 0) AS r3 FROM c)
SELECT * FROM (
  SELECT 'price missing' AS reason, r0 AS rows, n FROM r UNION ALL
  SELECT 'price == 0', r1, n FROM r UNION ALL
  SELECT 'price < min', r2, n FROM r UNION ALL
  SELECT 'gross_sqft missing or 0', r3, n FROM r) x"""
SALES_DROP_REASONS = f"""SELECT reason, CAST(rows AS BIGINT) AS rows,
  coalesce({rnd('100.0 * rows / nullif(n, 0)', 1)}, 0.0) AS pct FROM ({SALES_DROP_REASONS}) y"""

FEED_DROP_REASONS = SALES_DROP_REASONS.replace(num('sale_price'), num('sale_price', True)) \
    .replace(num('gross_square_feet'), num('gross_square_feet', True)) \
    .replace("FROM rolling_sales", "FROM sales_feed")

BOROUGH_SURVIVAL = with_(SALES) + f"""
, src AS (SELECT {BOROUGH.format(c='borough')} AS borough, count(*) AS source FROM rolling_sales GROUP BY 1),
k AS (SELECT borough, count(*) AS kept FROM sales WHERE borough IS NOT NULL GROUP BY 1)
SELECT borough, CAST(kept AS BIGINT) AS kept, CAST(coalesce(source, 0) AS BIGINT) AS source,
       {rnd('100.0 * kept / nullif(source, 0)', 1)} AS pct
FROM k LEFT JOIN src USING (borough)"""

SALES_LINEAGE = with_(SALES) + f"""
, src AS (SELECT {BOROUGH.format(c='borough')} AS b, count(*) AS n FROM rolling_sales GROUP BY 1),
t AS (SELECT (SELECT count(*) FROM rolling_sales) AS s, (SELECT count(*) FROM sales) AS k,
             (SELECT count(*) FROM coerced WHERE sale_price >= 10000 AND gross_sqft > 0) AS m)
SELECT 'source_rows' AS key, CAST(s AS VARCHAR) AS value FROM t UNION ALL
SELECT 'kept_rows', CAST(k AS VARCHAR) FROM t UNION ALL
SELECT 'dropped_rows', CAST(s - k AS VARCHAR) FROM t UNION ALL
SELECT 'duplicate_rows', CAST(m - k AS VARCHAR) FROM t UNION ALL
SELECT 'source_rows.' || b, CAST(n AS VARCHAR) FROM src WHERE b IS NOT NULL"""

CALENDAR_SUMMARY = with_(PRICES) + """SELECT ticker, CAST(count(*) AS BIGINT) AS trading_days,
  min(date) AS first_day, max(date) AS last_day FROM prices GROUP BY 1 ORDER BY 2, 1"""

DUPLICATE_PRICE_KEYS = with_(PRICES) + """SELECT ticker, date, CAST(count(*) AS BIGINT) AS copies
  FROM prices GROUP BY 1, 2 HAVING count(*) > 1"""

LATEST_CLOSE = with_(PRICES, COMPANIES) + """SELECT c.name, c.sector, p.date, p.close
  FROM prices p JOIN companies c USING (ticker)
  WHERE c.is_nyc_hq = 1 AND p.date = (SELECT max(date) FROM prices) ORDER BY p.close DESC"""

ENDPOINT_CHANGE = with_(PRICES, COMPANIES) + f"""
, e AS (SELECT ticker, arg_min(close, date) AS f, arg_max(close, date) AS l FROM prices GROUP BY 1)
SELECT c.name, {rnd('f', 2)} AS open_price, {rnd('l', 2)} AS close_price,
       {rnd('100.0 * (l - f) / nullif(f, 0)', 2)} AS pct_change
FROM e JOIN companies c USING (ticker) WHERE c.sector = 'Real Estate' ORDER BY pct_change DESC"""

SECTOR_RETURNS = with_(PRICES, COMPANIES, RETURNS) + f"""
, a AS (SELECT c.sector, count(DISTINCT r.ticker) AS tickers, avg(r.daily_return) AS m
        FROM returns r JOIN companies c USING (ticker)
        WHERE c.is_nyc_hq = 1 AND r.daily_return IS NOT NULL GROUP BY 1)
SELECT sector, CAST(tickers AS BIGINT) AS tickers, {rnd('m * 100.0', 4)} AS avg_daily_return_pct,
       {rnd('m * 100.0 * 252', 2)} AS annualized_pct FROM a ORDER BY 3 DESC"""

MONTHLY_RETURN_PROFILE = with_(PRICES, RETURNS) + f"""
, a AS (SELECT strftime(date, '%Y-%m') AS month, avg(daily_return) AS m, min(daily_return) AS lo,
               max(daily_return) AS hi FROM returns
        WHERE ticker = 'QXR' AND daily_return IS NOT NULL GROUP BY 1)
SELECT month, {rnd('m * 100.0', 4)} AS avg_daily_return_pct, {rnd('lo * 100.0', 2)} AS worst_day_pct,
       {rnd('hi * 100.0', 2)} AS best_day_pct FROM a ORDER BY month"""

TREND_STATE = with_(PRICES) + f"""
, m AS (SELECT ticker, date, close,
               avg(close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS m7,
               avg(close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS m30
        FROM prices WHERE ticker IN ('QXR', 'ZVT', 'JQP'))
SELECT ticker, date, {rnd('close', 2)} AS close, {rnd('m7', 2)} AS ma_7, {rnd('m30', 2)} AS ma_30,
       CASE WHEN m7 > m30 THEN 'above' ELSE 'below' END AS short_vs_long FROM m ORDER BY ticker, date"""

CUMULATIVE_RETURN_RANK = with_(PRICES, COMPANIES) + f"""
, f AS (SELECT ticker, arg_min(close, date) AS f FROM prices GROUP BY 1),
l AS (SELECT ticker, close AS l FROM prices WHERE date = (SELECT max(date) FROM prices)),
r AS (SELECT ticker, c.name, (l - f) / nullif(f, 0) AS r FROM l JOIN f USING (ticker)
      JOIN companies c USING (ticker))
SELECT ticker, name, {rnd('r * 100.0', 2)} AS cumulative_return_pct,
       CAST(rank() OVER (ORDER BY r DESC NULLS LAST) AS BIGINT) AS rank FROM r ORDER BY rank, ticker"""

BOROUGH_PROFILE = with_(SALES) + f"""
, a AS (SELECT borough, count(*) AS n, avg({PSF}) AS psf, avg(sale_price) AS p,
               avg(2017 - year_built) AS age FROM sales WHERE year_built > 1800 GROUP BY 1)
SELECT borough, CAST(n AS BIGINT) AS sales, {rnd('psf', 0)} AS avg_psf, {rnd('p', 0)} AS avg_price,
       {rnd('age', 0)} AS avg_building_age FROM a ORDER BY avg_psf DESC"""

MONTHLY_SALES = with_(SALES) + f"""
, a AS (SELECT strftime(sale_date, '%Y-%m') AS month, count(*) AS n, avg({PSF}) AS psf FROM sales GROUP BY 1)
SELECT month, CAST(n AS BIGINT) AS sales, {rnd('psf', 0)} AS avg_psf FROM a ORDER BY month"""

TOP_NEIGHBORHOODS = with_(SALES) + f"""
, a AS (SELECT borough, neighborhood, count(*) AS n, avg({PSF}) AS psf FROM sales GROUP BY 1, 2)
SELECT borough, neighborhood, CAST(n AS BIGINT) AS sales, {rnd('psf', 0)} AS avg_psf FROM a
WHERE n >= 100 ORDER BY n DESC, borough NULLS FIRST, neighborhood NULLS FIRST LIMIT 15"""

CONSTRUCTION_MIX = with_(SALES) + f"""
, a AS (SELECT borough, count(*) AS n, count(*) FILTER (WHERE year_built >= 2000) AS new,
               avg(CASE WHEN year_built >= 2000 THEN {PSF} END) AS np,
               avg(CASE WHEN year_built BETWEEN 1801 AND 1949 THEN {PSF} END) AS op
        FROM sales WHERE year_built > 1800 GROUP BY 1)
SELECT borough, CAST(n AS BIGINT) AS total_sales, CAST(new AS BIGINT) AS built_since_2000,
       {rnd('100.0 * new / n', 1)} AS pct_new, {rnd('np', 0)} AS new_psf, {rnd('op', 0)} AS prewar_psf
FROM a ORDER BY pct_new DESC"""

SALES_COMPOSITION = with_(SALES) + f"""
, a AS (SELECT count(*) AS n,
               count(*) FILTER (WHERE borough IS NOT NULL AND borough <> 'Manhattan') AS o,
               count(*) FILTER (WHERE borough IS NOT NULL AND borough <> 'Manhattan'
                 AND (starts_with(building_class_category, '01 ') OR starts_with(building_class_category, '02 '))) AS f,
               count(*) FILTER (WHERE upper(building_class_category) LIKE '%OFFICE%') AS off FROM sales)
SELECT {rnd('100.0 * o / nullif(n, 0)', 1)} AS pct_outside_manhattan,
       {rnd('100.0 * f / nullif(n, 0)', 1)} AS pct_outer_borough_1_2_family,
       CAST(CASE WHEN n > 0 THEN off END AS BIGINT) AS office_building_sales FROM a"""

PSF_BY_BOROUGH = with_(SALES) + f"""
, a AS (SELECT borough, avg({PSF}) AS v, count(*) AS n FROM sales
        WHERE sale_price >= 10000 AND gross_sqft > 0 GROUP BY 1)
SELECT borough AS label, {rnd('v', 2)} AS value, CAST(n AS BIGINT) AS n FROM a ORDER BY value DESC, label"""

MONTHLY_VOLUME = with_(SALES) + """SELECT strftime(sale_date, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS sales
  FROM sales WHERE sale_price >= 10000 AND gross_sqft > 0 GROUP BY 1 ORDER BY 1"""

PRICE_KEY = "ticker || ' ' || strftime(date, '%Y-%m-%d')"

CHECK_PRICE_REQUIRED = with_(PRICES) + f"""SELECT {PRICE_KEY} AS record_key,
  'null price or volume' AS value FROM prices
  WHERE open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR volume IS NULL"""

CHECK_FULL_CALENDAR = with_(PRICES) + f"""
, t AS (SELECT DISTINCT ticker FROM prices), d AS (SELECT DISTINCT date FROM prices)
SELECT {PRICE_KEY} AS record_key, 'missing' AS value FROM t CROSS JOIN d
WHERE NOT EXISTS (SELECT 1 FROM prices p WHERE p.ticker = t.ticker AND p.date = d.date)"""


def _f2(c: str, places: int) -> str:
    return f"printf('%.{places}f', coalesce({rnd(c, places)}, 0.0))"


CHECK_OHLC = with_(PRICES) + f"""SELECT {PRICE_KEY} AS record_key,
  'O=' || {_f2('open', 2)} || ' H=' || {_f2('high', 2)} || ' L=' || {_f2('low', 2)} || ' C=' || {_f2('close', 2)} AS value
FROM prices
WHERE low <= 0 OR (open IS NOT NULL AND close IS NOT NULL AND low > least(open, close))
   OR (open IS NOT NULL AND close IS NOT NULL AND high < greatest(open, close))"""

CHECK_VOLUME_POSITIVE = with_(PRICES) + f"""SELECT {PRICE_KEY} AS record_key,
  CAST(volume AS VARCHAR) AS value FROM prices WHERE volume <= 0"""

CHECK_YEAR_BUILT = with_(SALES) + """SELECT CAST(sale_id AS VARCHAR) AS record_key,
  CAST(year_built AS VARCHAR) AS value FROM sales
  WHERE year_built IS NULL OR year_built < 1800 OR year_built > year(sale_date)"""

CHECK_SALES_VALUES = with_(SALES) + f"""SELECT CAST(sale_id AS VARCHAR) AS record_key,
  coalesce(borough, '') || ' | $' || {_f2('sale_price', 0)} || ' | ' || {_f2('gross_sqft', 0)} || ' sqft' AS value
FROM sales WHERE borough NOT IN ('Manhattan', 'Bronx', 'Brooklyn', 'Queens', 'Staten Island')
  OR sale_price < 10000 OR gross_sqft <= 0"""

CHECK_PERIOD_ALIGNMENT = with_(PRICES, SALES) + """
, pm AS (SELECT DISTINCT strftime(date, '%Y-%m') AS m FROM prices WHERE date IS NOT NULL),
sm AS (SELECT DISTINCT strftime(sale_date, '%Y-%m') AS m FROM sales WHERE sale_date IS NOT NULL)
SELECT coalesce(pm.m, sm.m) AS record_key,
       CASE WHEN sm.m IS NULL THEN 'prices only' ELSE 'sales only' END AS value
FROM pm FULL OUTER JOIN sm ON pm.m = sm.m WHERE pm.m IS NULL OR sm.m IS NULL"""

ROBUST_Z = """z AS (
  SELECT r.ticker, r.date, r.daily_return,
         CASE WHEN s.mad = 0 THEN 0.0 ELSE (r.daily_return - s.med) / (1.4826 * s.mad) END AS robust_z
  FROM returns r JOIN (
    SELECT x.ticker, any_value(x.med) AS med, median(abs(x.daily_return - x.med)) AS mad
    FROM (SELECT ticker, daily_return, median(daily_return) OVER (PARTITION BY ticker) AS med
          FROM returns WHERE daily_return IS NOT NULL) x GROUP BY x.ticker) s USING (ticker)
  WHERE r.daily_return IS NOT NULL)"""


def _signed(c: str, places: int) -> str:
    return f"printf('%+.{places}f', {rnd(c, places)})"


CHECK_RETURN_OUTLIERS = with_(PRICES, RETURNS, ROBUST_Z) + f"""SELECT {PRICE_KEY} AS record_key,
  {_signed('daily_return * 100.0', 2)} || '% (z=' || {_signed('robust_z', 1)} || ')' AS value
FROM z WHERE abs(robust_z) > 5.0"""

CHECK_PSF_OUTLIERS = with_(SALES) + f"""
, x AS (SELECT sale_id, borough, building_class_category, {PSF} AS psf, log10({PSF}) AS x FROM sales
        WHERE borough IS NOT NULL AND building_class_category IS NOT NULL),
q AS (SELECT borough, building_class_category, count(*) AS n, quantile_cont(x, 0.25) AS q1,
             quantile_cont(x, 0.75) AS q3 FROM x WHERE x IS NOT NULL GROUP BY 1, 2)
SELECT CAST(sale_id AS VARCHAR) AS record_key, '$' || format('{{:,.2f}}', {rnd('psf', 2)}) || '/sqft' AS value
FROM x JOIN q USING (borough, building_class_category)
WHERE n >= 30 AND (x < q1 - 3.0 * (q3 - q1) OR x > q3 + 3.0 * (q3 - q1))"""

MISSING_TICKERS = """WITH bars AS (SELECT upper(split_part(source_file, '.us.txt', 1)) AS ticker, bar_date FROM price_bars),
listed AS (SELECT DISTINCT symbol AS ticker FROM issuers)
SELECT ticker, CASE WHEN ticker IN (SELECT ticker FROM bars) THEN 'no rows in window' ELSE 'no file' END AS reason
FROM listed WHERE ticker NOT IN (
  SELECT ticker FROM bars WHERE bar_date BETWEEN DATE '2016-09-01' AND DATE '2017-08-31')"""

CALENDAR_EVENNESS = with_(PRICES) + """
, c AS (SELECT ticker, count(*) AS rows FROM prices GROUP BY 1)
SELECT ticker, CAST(rows AS BIGINT) AS rows, (SELECT min(rows) = max(rows) FROM c) AS even FROM c"""

RETURNS_WARMUP_REPORT = with_(PRICES, RETURNS) + """
, t AS (SELECT count(DISTINCT ticker) AS t, count(*) FILTER (WHERE daily_return IS NULL) AS a,
               count(*) FILTER (WHERE ma_7 IS NULL) AS b, count(*) FILTER (WHERE ma_30 IS NULL) AS c FROM returns)
SELECT 'daily_return' AS "column", CAST(t AS BIGINT) AS expected, CAST(a AS BIGINT) AS actual FROM t UNION ALL
SELECT 'ma_7', CAST(6 * t AS BIGINT), CAST(b AS BIGINT) FROM t UNION ALL
SELECT 'ma_30', CAST(29 * t AS BIGINT), CAST(c AS BIGINT) FROM t"""

PERIOD_RETURNS = with_(PRICES, COMPANIES) + f"""
, r AS (SELECT c.sector, p.label, 100.0 * (e.close - s.close) / nullif(s.close, 0) AS ret
        FROM report_periods p JOIN prices s ON s.date = p.start_day
        JOIN prices e ON e.ticker = s.ticker AND e.date = p.end_day
        JOIN companies c ON c.ticker = s.ticker
        WHERE c.sector IN ('Real Estate', 'Financials'))
SELECT sector, label, {rnd('avg(ret)', 1)} AS avg_return_pct FROM r GROUP BY 1, 2 ORDER BY 1, 2"""

BASKET_REBASED_CLOSE = with_(PRICES) + f"""
, b AS (SELECT ticker, date, 100.0 * close / nullif(first(close ORDER BY date, close NULLS LAST) OVER (PARTITION BY ticker), 0) AS i
        FROM prices WHERE ticker IN ('QXR', 'ZVT', 'JQP'))
SELECT ticker, date, {rnd('i', 2)} AS index FROM b"""

FEED_RESUME_ROWS = with_(SALES) + """SELECT * FROM sales_feed
WHERE try_strptime(substr(sale_date, 1, 10), '%Y-%m-%d') >= (SELECT max(sale_date) FROM sales)"""

FEED_CLEAN = f"""fc AS (
  SELECT record_id, fetched_at,
         {BOROUGH.format(c="TRY_CAST(trim(borough) AS INTEGER)")} AS borough,
         regexp_replace(neighborhood, '^\\s+|\\s+$', '', 'g') AS neighborhood,
         regexp_replace(building_class_category, '^\\s+|\\s+$', '', 'g') AS building_class_category,
         {num('sale_price', True)} AS sale_price,
         CAST(try_strptime(substr(sale_date, 1, 10), '%Y-%m-%d') AS DATE) AS sale_date,
         {num('gross_square_feet', True)} AS gross_sqft,
         CAST({num('year_built', True)} AS INTEGER) AS year_built
  FROM sales_feed)"""

FEED_INCREMENTAL_MERGE = with_(FEED_CLEAN) + """SELECT borough, neighborhood, building_class_category,
  sale_price, sale_date, gross_sqft, year_built FROM fc
WHERE sale_price >= 10000 AND gross_sqft > 0
QUALIFY row_number() OVER (PARTITION BY borough, neighborhood, sale_date, sale_price, gross_sqft
                           ORDER BY fetched_at NULLS FIRST, record_id NULLS FIRST) = 1"""

FEED_LATE_ARRIVALS = """WITH r AS (SELECT fetched_at, CAST(try_strptime(substr(sale_date, 1, 10), '%Y-%m-%d') AS DATE) AS d
           FROM sales_feed),
m AS (SELECT r.*, (SELECT max(d) FROM r r2 WHERE r2.fetched_at < r.fetched_at) AS mark FROM r)
SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS pull_day, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE d < mark) AS BIGINT) AS late_rows,
       CAST(max(CAST(timezone('UTC', fetched_at) AS DATE) - d) AS BIGINT) AS max_lag_days
FROM m GROUP BY 1 ORDER BY 1"""

COMBINED_SALES = with_(SALES, FEED_CLEAN, f"""feed AS ({FEED_INCREMENTAL_MERGE.split(with_(FEED_CLEAN))[1]})""") + """
SELECT 'file' AS source, sale_id, block, lot, borough, neighborhood, building_class_category,
       sale_price, sale_date, gross_sqft, year_built FROM sales
UNION ALL
SELECT 'feed', NULL, NULL, NULL, f.* FROM feed f
WHERE NOT EXISTS (SELECT 1 FROM sales s WHERE s.borough IS NOT DISTINCT FROM f.borough
  AND s.neighborhood IS NOT DISTINCT FROM f.neighborhood AND s.sale_date IS NOT DISTINCT FROM f.sale_date
  AND s.sale_price = f.sale_price AND s.gross_sqft = f.gross_sqft)"""

MULTI_LOT_SALES = with_(SALES) + """SELECT min(sale_id) AS sale_id, borough, sale_date, sale_price,
  CAST(count(*) AS BIGINT) AS lots, sum(gross_sqft) AS total_sqft, sale_price / sum(gross_sqft) AS psf
FROM sales GROUP BY borough, sale_date, sale_price"""

COVERAGE_WEIGHTED_INDEX = with_(SALES, f"""dated AS (SELECT *, strftime(sale_date, '%Y-%m') AS month, {PSF} AS psf FROM sales WHERE sale_date IS NOT NULL),
p AS (SELECT borough, month, avg(psf) AS v FROM dated WHERE borough IS NOT NULL GROUP BY ALL),
r AS (SELECT borough, month, v / first_value(v) OVER (PARTITION BY borough ORDER BY month) AS r FROM p),
w AS (SELECT {BOROUGH.format(c='borough')} AS borough, count(*) AS w FROM rolling_sales GROUP BY 1),
weighted AS (SELECT month, count(*) AS n, 100 * sum(w * r) / sum(w) AS i FROM r JOIN w USING (borough) GROUP BY month),
plain AS (SELECT month, avg(psf) AS v FROM dated GROUP BY month),
based AS (SELECT month, 100 * v / (SELECT min_by(v, month) FROM plain) AS i FROM plain)""") + f"""
SELECT b.month, CAST(coalesce(n, 0) AS BIGINT) AS boroughs, {rnd('b.i', 1)} AS plain_index, {rnd('weighted.i', 1)} AS weighted_index
FROM based b LEFT JOIN weighted USING (month) ORDER BY 1"""

# query name -> reference SQL
REFERENCE_SQL = {
    "index_comparison": INDEX_COMPARISON,
    "sales_drop_reasons": SALES_DROP_REASONS,
    "feed_drop_reasons": FEED_DROP_REASONS,
    "borough_survival": BOROUGH_SURVIVAL,
    "sales_lineage": SALES_LINEAGE,
    "calendar_summary": CALENDAR_SUMMARY,
    "duplicate_price_keys": DUPLICATE_PRICE_KEYS,
    "latest_close": LATEST_CLOSE,
    "endpoint_change": ENDPOINT_CHANGE,
    "sector_returns": SECTOR_RETURNS,
    "monthly_return_profile": MONTHLY_RETURN_PROFILE,
    "trend_state": TREND_STATE,
    "cumulative_return_rank": CUMULATIVE_RETURN_RANK,
    "borough_profile": BOROUGH_PROFILE,
    "monthly_sales": MONTHLY_SALES,
    "top_neighborhoods": TOP_NEIGHBORHOODS,
    "construction_mix": CONSTRUCTION_MIX,
    "sales_composition": SALES_COMPOSITION,
    "psf_by_borough": PSF_BY_BOROUGH,
    "monthly_volume": MONTHLY_VOLUME,
    "check_price_required": CHECK_PRICE_REQUIRED,
    "check_full_calendar": CHECK_FULL_CALENDAR,
    "check_ohlc": CHECK_OHLC,
    "check_volume_positive": CHECK_VOLUME_POSITIVE,
    "check_year_built": CHECK_YEAR_BUILT,
    "check_sales_values": CHECK_SALES_VALUES,
    "check_period_alignment": CHECK_PERIOD_ALIGNMENT,
    "check_return_outliers": CHECK_RETURN_OUTLIERS,
    "check_psf_outliers": CHECK_PSF_OUTLIERS,
    "missing_tickers": MISSING_TICKERS,
    "calendar_evenness": CALENDAR_EVENNESS,
    "returns_warmup_report": RETURNS_WARMUP_REPORT,
    "period_returns": PERIOD_RETURNS,
    "basket_rebased_close": BASKET_REBASED_CLOSE,
    "feed_resume_rows": FEED_RESUME_ROWS,
    "feed_incremental_merge": FEED_INCREMENTAL_MERGE,
    "feed_stream_ingest": FEED_INCREMENTAL_MERGE,
    "feed_late_arrivals": FEED_LATE_ARRIVALS,
    "combine_sales_sources": COMBINED_SALES,
    "merge_multi_lot_sales": MULTI_LOT_SALES,
    "coverage_weighted_index": COVERAGE_WEIGHTED_INDEX,
}


PSF_FLAGS = f"""px AS (SELECT sale_id, borough, building_class_category, {PSF} AS psf, log10({PSF}) AS x
        FROM sales WHERE borough IS NOT NULL AND building_class_category IS NOT NULL),
pq AS (SELECT borough, building_class_category, count(*) AS n, quantile_cont(x, 0.25) AS q1,
              quantile_cont(x, 0.75) AS q3 FROM px WHERE x IS NOT NULL GROUP BY 1, 2),
flags AS (SELECT CAST(sale_id AS VARCHAR) AS record_key,
                 '$' || format('{{:,.2f}}', {rnd('psf', 2)}) || '/sqft' AS value
          FROM px JOIN pq USING (borough, building_class_category)
          WHERE n >= 30 AND (x < q1 - 3.0 * (q3 - q1) OR x > q3 + 3.0 * (q3 - q1))),
clean AS (SELECT * FROM sales WHERE CAST(sale_id AS VARCHAR) NOT IN (SELECT record_key FROM flags))"""

CHECK_PRICE_UNIQUE = with_(PRICES) + f"""SELECT {PRICE_KEY} AS record_key,
  CAST(count(*) AS VARCHAR) || ' copies' AS value FROM prices GROUP BY ticker, date HAVING count(*) > 1"""

CHECK_TICKER_REFERENCE = with_(PRICES, COMPANIES) + """SELECT DISTINCT ticker AS record_key,
  'no row in companies' AS value FROM prices
  WHERE ticker IS NOT NULL AND ticker NOT IN (SELECT ticker FROM companies)"""

CHECK_SALES_REQUIRED = with_(SALES) + """SELECT CAST(sale_id AS VARCHAR) AS record_key,
  'null required field' AS value FROM sales
  WHERE borough IS NULL OR block IS NULL OR lot IS NULL OR sale_date IS NULL OR sale_price IS NULL
     OR gross_sqft IS NULL"""

CHECK_SALES_UNIQUE = with_(SALES) + """SELECT coalesce(borough, '') || ' ' || coalesce(CAST(block AS VARCHAR), '')
  || '-' || coalesce(CAST(lot AS VARCHAR), '') || ' ' || coalesce(strftime(sale_date, '%Y-%m-%d'), '') AS record_key,
  CAST(count(*) AS VARCHAR) || ' copies' AS value
FROM sales GROUP BY borough, block, lot, sale_date, sale_price HAVING count(*) > 1"""

LINEAGE_SUMMARY = with_(SALES) + """, t AS (SELECT (SELECT count(*) FROM rolling_sales) AS s,
  (SELECT count(*) FROM sales) AS k,
  (SELECT count(*) FROM coerced WHERE sale_price >= 10000 AND gross_sqft > 0) AS m)
SELECT 'source_rows' AS key, CAST(s AS VARCHAR) AS value FROM t UNION ALL
SELECT 'kept_rows', CAST(k AS VARCHAR) FROM t UNION ALL
SELECT 'dropped_rows', CAST(s - k AS VARCHAR) FROM t UNION ALL
SELECT 'duplicate_rows', CAST(m - k AS VARCHAR) FROM t UNION ALL
SELECT 'data_source', 'real'"""

CHECK_BOROUGH_COVERAGE = with_(SALES) + f"""
, src AS (SELECT {BOROUGH.format(c='borough')} AS borough, count(*) AS s FROM rolling_sales GROUP BY 1),
j AS (SELECT src.borough, s, coalesce(k.k, 0) AS k FROM src
      LEFT JOIN (SELECT borough, count(*) AS k FROM sales GROUP BY 1) k USING (borough)
      WHERE src.borough IS NOT NULL)
SELECT borough AS record_key,
  format('{{:,}}', k) || ' of ' || format('{{:,}}', s) || ' source records kept ('
  || printf('%.1f', {rnd('100.0 * k / s', 1)}) || '%)' AS value
FROM j WHERE 1.0 * k / s < 0.20"""

FLAGS_BY_DATE = with_(PRICES, RETURNS, ROBUST_Z) + f"""
, f AS (SELECT ticker, strftime(date, '%Y-%m-%d') AS trade_date,
               {_signed('daily_return * 100.0', 2)} || '% (z=' || {_signed('robust_z', 1)} || ')' AS value
        FROM z WHERE abs(robust_z) > 5.0)
SELECT trade_date, CAST(count(*) AS BIGINT) AS tickers_flagged,
       array_to_string(list_sort(list(ticker || ' ' || value)), '; ') AS moves
FROM f GROUP BY 1 ORDER BY 2 DESC, 1"""

ANALYSIS_READY_SALES = with_(SALES, PSF_FLAGS) + "SELECT * FROM clean"

FLAG_RATE_BY_CLASS = with_(SALES, PSF_FLAGS) + f"""
, a AS (SELECT building_class_category, count(*) AS n,
               count(*) FILTER (WHERE CAST(sale_id AS VARCHAR) IN (SELECT record_key FROM flags)) AS f
        FROM sales GROUP BY 1)
SELECT building_class_category, CAST(n AS BIGINT) AS sales, CAST(f AS BIGINT) AS flagged,
       {rnd('100.0 * f / n', 1)} AS flagged_pct
FROM a WHERE n >= 100 ORDER BY flagged_pct DESC, flagged DESC, building_class_category NULLS FIRST LIMIT 10"""

OUTLIER_SIDES = with_(SALES, PSF_FLAGS) + f"""
, peer AS (SELECT borough, building_class_category, avg({PSF}) AS m FROM sales GROUP BY 1, 2),
same AS (SELECT borough, sale_date, sale_price, count(*) AS c FROM sales GROUP BY 1, 2, 3)
SELECT CASE WHEN {PSF.replace('sale_price', 's.sale_price').replace('gross_sqft', 's.gross_sqft')} > peer.m
            THEN 'too expensive' ELSE 'too cheap' END AS side,
       CAST(count(*) AS BIGINT) AS flagged,
       CAST(count(*) FILTER (WHERE same.c > 1) AS BIGINT) AS same_price_on_other_lots
FROM sales s JOIN flags ON CAST(s.sale_id AS VARCHAR) = flags.record_key
LEFT JOIN peer ON peer.borough = s.borough AND peer.building_class_category = s.building_class_category
LEFT JOIN same ON same.borough = s.borough AND same.sale_date = s.sale_date AND same.sale_price = s.sale_price
GROUP BY 1"""

REVIEW_QUEUE = with_(SALES, PSF_FLAGS) + f"""SELECT flags.value AS price_per_sqft, borough, neighborhood,
  building_class_category, sale_price, gross_sqft, sale_date, block, lot
FROM sales JOIN flags ON CAST(sale_id AS VARCHAR) = flags.record_key
ORDER BY {PSF} DESC NULLS LAST, sale_price DESC NULLS LAST, block NULLS LAST, lot NULLS LAST,
         sale_date NULLS LAST LIMIT 25"""

INDEX_SENSITIVITY = with_(PRICES, SALES, PSF_FLAGS, f"""b AS (
  SELECT strftime(date, '%Y-%m') AS month, avg(close) AS v FROM prices
  WHERE ticker IN ('QXR', 'ZVT', 'JQP') GROUP BY 1),
a AS (SELECT strftime(sale_date, '%Y-%m') AS month, avg({PSF}) AS v FROM sales
      WHERE sale_date IS NOT NULL GROUP BY 1),
c AS (SELECT strftime(sale_date, '%Y-%m') AS month, avg({PSF}) AS v FROM clean
      WHERE sale_date IS NOT NULL GROUP BY 1),
bi AS (SELECT month, 100 * v / nullif(first(v ORDER BY month) OVER (), 0) AS i FROM b),
ai AS (SELECT month, 100 * v / nullif(first(v ORDER BY month) OVER (), 0) AS i FROM a),
ci AS (SELECT month, 100 * v / nullif(first(v ORDER BY month) OVER (), 0) AS i FROM c)""") + f"""
SELECT bi.month, {rnd('bi.i', 1)} AS reit_index, {rnd('ai.i', 1)} AS property_index_all,
       {rnd('ci.i', 1)} AS property_index_clean
FROM bi JOIN ai USING (month) JOIN ci USING (month) ORDER BY month"""

DATASET_KPIS = with_(PRICES, COMPANIES, SALES) + f"""
, k AS (SELECT (SELECT count(*) FROM companies) AS tickers, (SELECT count(DISTINCT date) FROM prices) AS days,
              (SELECT count(*) FROM sales WHERE sale_price >= 10000 AND gross_sqft > 0) AS valid,
              (SELECT count(*) FROM rolling_sales) - (SELECT count(*) FROM sales) AS junk,
              (SELECT count(*) FROM rolling_sales) AS source,
              (SELECT strftime(min(date), '%Y-%m-%d') || ' to ' || strftime(max(date), '%Y-%m-%d') FROM prices) AS range)
SELECT CAST(tickers AS BIGINT) AS tickers, CAST(days AS BIGINT) AS days, CAST(valid AS BIGINT) AS valid,
       CAST(junk AS BIGINT) AS junk, {rnd('junk * 100.0 / greatest(1, source)', 1)} AS pct_junk, range FROM k"""

REFERENCE_SQL.update({
    "check_price_unique": CHECK_PRICE_UNIQUE,
    "check_ticker_reference": CHECK_TICKER_REFERENCE,
    "check_sales_required": CHECK_SALES_REQUIRED,
    "check_sales_unique": CHECK_SALES_UNIQUE,
    "lineage_summary": LINEAGE_SUMMARY,
    "check_borough_coverage": CHECK_BOROUGH_COVERAGE,
    "flags_by_date": FLAGS_BY_DATE,
    "analysis_ready_sales": ANALYSIS_READY_SALES,
    "flag_rate_by_class": FLAG_RATE_BY_CLASS,
    "outlier_sides": OUTLIER_SIDES,
    "review_queue": REVIEW_QUEUE,
    "index_sensitivity": INDEX_SENSITIVITY,
    "dataset_kpis": DATASET_KPIS,
})


EVENT_ATTRIBUTION = with_(PRICES, RETURNS, COMPANIES, ROBUST_Z) + f"""
, f AS (SELECT ticker, date FROM z WHERE abs(robust_z) > 5.0),
rv AS (SELECT ticker, date, volume / nullif(avg(volume) OVER (PARTITION BY ticker ORDER BY date
              ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING), 0) AS vx FROM prices),
r AS (SELECT * FROM returns WHERE daily_return IS NOT NULL),
dd AS (SELECT date, sum(daily_return) AS s, count(*) AS c FROM r GROUP BY 1),
lo AS (SELECT ticker, date, (s - daily_return) / nullif(c - 1, 0) AS o FROM r JOIN dd USING (date)),
b AS (SELECT f.ticker, f.date, rt.daily_return, c.sector, rv.vx, lo.o FROM f
      JOIN returns rt USING (ticker, date) JOIN companies c USING (ticker) JOIN rv USING (ticker, date)
      LEFT JOIN lo USING (ticker, date))
SELECT b.date, b.ticker, coalesce(e.kind, 'UNEXPLAINED') AS kind, e.what,
       {rnd('b.daily_return * 100.0', 2)} AS move_pct, {rnd('b.vx', 1)} AS volume_x,
       {rnd('b.o * 100.0', 2)} AS others_pct, {rnd('(b.daily_return - b.o) * 100.0', 2)} AS stock_specific_pct
FROM b LEFT JOIN market_events e ON e.event_date = b.date
  AND (e.ticker = b.ticker OR e.sector = b.sector OR (e.ticker IS NULL AND e.sector IS NULL))
ORDER BY b.date, b.ticker"""

REFERENCE_SQL["event_attribution"] = EVENT_ATTRIBUTION


CHECK_RETURNS_RECONCILE = with_(PRICES, RETURNS) + f"""
, e AS (SELECT ticker, date,
               close / nullif(lag(close) OVER (PARTITION BY ticker ORDER BY date), 0) - 1 AS x FROM prices)
SELECT {PRICE_KEY.replace('ticker', 'r.ticker').replace('date,', 'r.date,')} AS record_key,
       'stored=' || {_f2('r.daily_return', 6)} || ' expected=' || {_f2('e.x', 6)} AS value
FROM returns r LEFT JOIN e ON e.ticker = r.ticker AND e.date = r.date
WHERE abs(r.daily_return - e.x) > 1e-9 OR ((r.daily_return IS NULL) <> (e.x IS NULL))"""

CHECK_LINEAGE = f"""SELECT 'nyc_property_sales' AS record_key,
  'source ' || s || ' - dropped ' || d || ', kept ' || k || ', loaded ' || l AS value
FROM (SELECT CAST(max(CASE WHEN key = 'source_rows' THEN value END) AS BIGINT) AS s,
             CAST(max(CASE WHEN key = 'dropped_rows' THEN value END) AS BIGINT) AS d,
             CAST(max(CASE WHEN key = 'kept_rows' THEN value END) AS BIGINT) AS k,
             ({with_(SALES)}SELECT count(*) FROM sales) AS l
      FROM ({SALES_LINEAGE}) m) t
WHERE s IS NULL OR d IS NULL OR k IS NULL OR s - d <> k OR k <> l"""

RETURN_OUTLIER_ROWS = with_(PRICES, RETURNS, ROBUST_Z) + f"""SELECT {PRICE_KEY} AS record_key,
  {_signed('daily_return * 100.0', 2)} || '% (z=' || {_signed('robust_z', 1)} || ')' AS value,
  abs(robust_z) AS order_value FROM z WHERE abs(robust_z) > 5.0"""

# check id, table, dimension, severity, threshold, reference SQL of its exceptions, of its population
SUITE = [
    ("prices.required_fields", "daily_prices", "completeness", "critical", 1.0, CHECK_PRICE_REQUIRED,
     with_(PRICES) + "SELECT count(*) FROM prices"),
    ("prices.full_trading_calendar", "daily_prices", "completeness", "critical", 1.0, CHECK_FULL_CALENDAR,
     with_(PRICES) + "SELECT count(DISTINCT ticker) * count(DISTINCT date) FROM prices"),
    ("prices.ohlc_consistent", "daily_prices", "validity", "critical", 1.0, CHECK_OHLC,
     with_(PRICES) + "SELECT count(*) FROM prices"),
    ("prices.volume_positive", "daily_prices", "validity", "warning", 1.0, CHECK_VOLUME_POSITIVE,
     with_(PRICES) + "SELECT count(*) FROM prices"),
    ("prices.unique_ticker_date", "daily_prices", "uniqueness", "critical", 1.0, CHECK_PRICE_UNIQUE,
     with_(PRICES) + "SELECT count(*) FROM prices"),
    ("prices.ticker_in_companies", "daily_prices", "consistency", "critical", 1.0, CHECK_TICKER_REFERENCE,
     with_(PRICES) + "SELECT count(DISTINCT ticker) FROM prices"),
    ("returns.reconcile_to_prices", "daily_returns", "consistency", "critical", 1.0, CHECK_RETURNS_RECONCILE,
     with_(PRICES, RETURNS) + "SELECT count(*) FROM returns"),
    ("sales.required_fields", "nyc_property_sales", "completeness", "critical", 1.0, CHECK_SALES_REQUIRED,
     with_(SALES) + "SELECT count(*) FROM sales"),
    ("sales.valid_values", "nyc_property_sales", "validity", "critical", 1.0, CHECK_SALES_VALUES,
     with_(SALES) + "SELECT count(*) FROM sales"),
    ("sales.year_built_plausible", "nyc_property_sales", "validity", "warning", 0.999, CHECK_YEAR_BUILT,
     with_(SALES) + "SELECT count(*) FROM sales"),
    ("sales.unique_natural_key", "nyc_property_sales", "uniqueness", "critical", 1.0, CHECK_SALES_UNIQUE,
     with_(SALES) + "SELECT count(*) FROM sales"),
    ("cross.period_alignment", "daily_prices + nyc_property_sales", "consistency", "critical", 1.0,
     CHECK_PERIOD_ALIGNMENT,
     with_(PRICES, SALES) + """SELECT count(*) FROM (
       SELECT strftime(date, '%Y-%m') FROM prices WHERE date IS NOT NULL UNION
       SELECT strftime(sale_date, '%Y-%m') FROM sales WHERE sale_date IS NOT NULL)"""),
    ("pipeline.lineage_reconciles", "pipeline_meta", "consistency", "critical", 1.0, CHECK_LINEAGE,
     "SELECT 1"),
    ("prices.return_outliers", "daily_returns", "accuracy", "warning", 0.99, RETURN_OUTLIER_ROWS,
     with_(PRICES, RETURNS) + "SELECT count(*) FROM returns WHERE daily_return IS NOT NULL"),
    ("sales.price_per_sqft_outliers", "nyc_property_sales", "accuracy", "warning", 0.98, CHECK_PSF_OUTLIERS,
     with_(SALES) + f"""SELECT coalesce(sum(n), 0) FROM (
       SELECT count(*) AS n FROM sales WHERE borough IS NOT NULL AND building_class_category IS NOT NULL
         AND log10({PSF}) IS NOT NULL GROUP BY borough, building_class_category HAVING count(*) >= 30)"""),
    ("sales.borough_coverage", "nyc_property_sales", "completeness", "warning", 1.0, CHECK_BOROUGH_COVERAGE,
     f"SELECT count(DISTINCT {BOROUGH.format(c='borough')}) FROM rolling_sales"),
]


def _suite_ctes() -> str:
    specs = ",\n  ".join(f"('{c}', '{t}', '{d}', '{s}', {th})" for c, t, d, s, th, _, _ in SUITE)
    pops = "\n  UNION ALL ".join(f"SELECT '{c}' AS check_id, CAST(({pop}) AS BIGINT) AS n"
                                 for c, _, _, _, _, _, pop in SUITE)
    excs = "\n  UNION ALL ".join(
        f"SELECT '{c}' AS check_id, record_key, value, "
        + ("order_value" if c == "prices.return_outliers" else "CAST(NULL AS DOUBLE) AS order_value")
        + f" FROM ({exc})" for c, _, _, _, _, exc, _ in SUITE)
    return f"""WITH spec(check_id, table_name, dimension, severity, threshold) AS (VALUES
  {specs}),
pop AS ({pops}),
exc AS ({excs}),
res AS (
  SELECT CAST(1 AS BIGINT) AS run_id, spec.check_id, table_name, dimension, severity,
         coalesce(pop.n, 0) AS rows_checked,
         CAST((SELECT count(*) FROM exc WHERE exc.check_id = spec.check_id) AS BIGINT) AS rows_failed,
         CAST(threshold AS DOUBLE) AS threshold
  FROM spec LEFT JOIN pop USING (check_id)),
results AS (
  SELECT run_id, check_id, table_name, dimension, severity, rows_checked, rows_failed,
         CASE WHEN rows_checked = 0 THEN 0.0 ELSE 1.0 - rows_failed / rows_checked END AS pass_rate,
         threshold FROM res),
scored AS (
  SELECT *, CASE WHEN pass_rate >= threshold THEN 'PASS' WHEN severity = 'critical' THEN 'FAIL'
                 ELSE 'WARN' END AS status FROM results)
"""


RUN_QUALITY_SUITE = _suite_ctes() + """SELECT run_id, check_id, table_name, dimension, severity,
  rows_checked, rows_failed, pass_rate, threshold, status FROM scored"""

NIGHTLY_REFRESH = _suite_ctes() + """SELECT run_id, check_id, table_name, dimension, severity,
  rows_checked, rows_failed, pass_rate, threshold, status,
  CASE WHEN (SELECT count(*) FROM scored WHERE status = 'FAIL') > 0 THEN 'failed' ELSE 'passed' END AS gate
FROM scored"""

QUALITY_SCORECARD = _suite_ctes() + f"""SELECT status, check_id, dimension, rows_checked, rows_failed,
  {rnd('pass_rate * 100.0', 2)} AS pass_pct, {rnd('threshold * 100.0', 1)} AS threshold_pct
FROM scored ORDER BY CASE status WHEN 'FAIL' THEN 0 WHEN 'WARN' THEN 1 ELSE 2 END, pass_rate, check_id"""

DIMENSION_SUMMARY = _suite_ctes() + f"""SELECT dimension, CAST(count(*) AS BIGINT) AS checks,
  {rnd('avg(pass_rate) * 100.0', 2)} AS avg_pass_pct,
  CAST(count(*) FILTER (WHERE status <> 'PASS') AS BIGINT) AS not_passing
FROM scored GROUP BY dimension ORDER BY avg_pass_pct, dimension"""

EXCEPTION_SAMPLES = _suite_ctes() + """, ranked AS (
  SELECT check_id, record_key, value,
         row_number() OVER (PARTITION BY check_id ORDER BY
           CASE WHEN check_id = 'prices.return_outliers' THEN order_value END DESC NULLS LAST,
           record_key NULLS LAST, value NULLS LAST) AS sample_no
  FROM exc)
SELECT r.check_id, CAST(r.sample_no AS INTEGER) AS sample_no, s.rows_failed, r.record_key, r.value
FROM ranked r JOIN scored s USING (check_id) WHERE r.sample_no <= 5 AND s.rows_failed > 0"""

EXCEPTIONS_BY_DAY = _suite_ctes() + """SELECT check_id, substr(record_key, instr(record_key, ' ') + 1) AS trade_date,
  CAST(count(*) AS BIGINT) AS exceptions
FROM exc WHERE check_id IN ('prices.required_fields', 'prices.full_trading_calendar', 'prices.ohlc_consistent',
  'prices.volume_positive', 'prices.unique_ticker_date', 'returns.reconcile_to_prices', 'prices.return_outliers')
GROUP BY 1, 2 ORDER BY 1, 2"""

REFERENCE_SQL.update({
    "exceptions_by_day": EXCEPTIONS_BY_DAY,
    "check_returns_reconcile": CHECK_RETURNS_RECONCILE,
    "check_lineage": CHECK_LINEAGE,
    "run_quality_suite": RUN_QUALITY_SUITE,
    "nightly_refresh": NIGHTLY_REFRESH,
    "quality_scorecard": QUALITY_SCORECARD,
    "dimension_summary": DIMENSION_SUMMARY,
    "exception_samples": EXCEPTION_SAMPLES,
})


INGEST_PRICE_FILES = with_(PRICES) + "SELECT * FROM prices"

BUILD_COMPANY_DIMENSION = with_(PRICES, COMPANIES) + "SELECT * FROM companies"

INGEST_PROPERTY_SALES = with_(SALES) + "SELECT * FROM sales"

LOAD_SNAPSHOT = with_(PRICES, COMPANIES, RETURNS, SALES) + f"""
, lin AS ({SALES_LINEAGE})
SELECT 'companies' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM companies UNION ALL
SELECT 'daily_prices', count(*) FROM prices UNION ALL
SELECT 'daily_returns', count(*) FROM returns UNION ALL
SELECT 'nyc_property_sales', count(*) FROM sales UNION ALL
SELECT 'pipeline_meta', (SELECT count(*) + 1 FROM lin)"""

FEED_STREAM_MONTHLY_VOLUME = with_(FEED_CLEAN) + """SELECT strftime(sale_date, '%Y-%m') AS month,
  CAST(count(*) AS BIGINT) AS sales
FROM (SELECT DISTINCT borough, neighborhood, sale_date, sale_price, gross_sqft FROM fc
      WHERE sale_price >= 10000 AND gross_sqft > 0) GROUP BY 1 ORDER BY 1"""

BASKET_PAIRS = """one AS (SELECT ticker, date, avg(daily_return) AS daily_return FROM returns
        WHERE daily_return IS NOT NULL GROUP BY 1, 2),
pairs AS (
  SELECT x.ticker AS x_ticker, y.ticker AS y_ticker,
         covar_pop(x.daily_return, y.daily_return)
           / nullif(stddev_pop(x.daily_return) * stddev_pop(y.daily_return), 0) AS corr
  FROM one x JOIN one y ON x.date = y.date AND x.ticker <> y.ticker
  WHERE x.ticker IN ('QXR', 'ZVT', 'JQP')
  GROUP BY 1, 2)"""

SECTOR_CORRELATION = with_(PRICES, COMPANIES, RETURNS, BASKET_PAIRS) + f"""
SELECT x_ticker AS reit, c.sector AS vs_sector, {rnd('avg(corr)', 2)} AS avg_correlation
FROM pairs JOIN companies c ON c.ticker = pairs.y_ticker GROUP BY 1, 2
ORDER BY reit, avg_correlation DESC NULLS LAST, vs_sector"""

MONTHLY_THREE = f"""b AS (SELECT strftime(date, '%Y-%m') AS month, avg(close) AS v FROM prices
      WHERE ticker IN ('QXR', 'ZVT', 'JQP') GROUP BY 1),
a AS (SELECT strftime(sale_date, '%Y-%m') AS month, avg({PSF}) AS v FROM sales
      WHERE sale_date IS NOT NULL GROUP BY 1),
c AS (SELECT strftime(sale_date, '%Y-%m') AS month, avg({PSF}) AS v FROM clean
      WHERE sale_date IS NOT NULL GROUP BY 1)"""

CHANGE_CORRELATION = with_(PRICES, SALES, PSF_FLAGS, MONTHLY_THREE) + f"""
, m AS (SELECT month, b.v AS b, a.v AS a, c.v AS c FROM b JOIN a USING (month) JOIN c USING (month)),
d AS (SELECT b / nullif(lag(b) OVER (ORDER BY month), 0) - 1 AS db,
             a / nullif(lag(a) OVER (ORDER BY month), 0) - 1 AS da,
             c / nullif(lag(c) OVER (ORDER BY month), 0) - 1 AS dc FROM m)
SELECT 'all sales' AS property_series,
       CAST(count(*) FILTER (WHERE db IS NOT NULL AND da IS NOT NULL) AS BIGINT) AS monthly_changes,
       {rnd('covar_pop(db, da) / nullif(stddev_pop(CASE WHEN da IS NOT NULL THEN db END) * stddev_pop(CASE WHEN db IS NOT NULL THEN da END), 0)', 2)} AS correlation
FROM d UNION ALL
SELECT 'quality flags removed',
       CAST(count(*) FILTER (WHERE db IS NOT NULL AND dc IS NOT NULL) AS BIGINT),
       {rnd('covar_pop(db, dc) / nullif(stddev_pop(CASE WHEN dc IS NOT NULL THEN db END) * stddev_pop(CASE WHEN db IS NOT NULL THEN dc END), 0)', 2)}
FROM d"""

INDEX_YEAR_CHANGE = with_(PRICES, SALES, PSF_FLAGS, MONTHLY_THREE) + f"""
, last AS (SELECT max(month) AS m FROM b JOIN a USING (month) JOIN c USING (month)),
s AS (SELECT 'basket' AS series, * FROM b UNION ALL SELECT 'property all sales', * FROM a
      UNION ALL SELECT 'property clean sales', * FROM c),
r AS (SELECT series, month, 100.0 * v / nullif(first(v ORDER BY month) OVER (PARTITION BY series), 0) AS i,
             min(month) OVER (PARTITION BY series) AS base_month FROM s)
SELECT series, base_month, month AS last_month, {rnd('i - 100.0', 1)} AS change_pct
FROM r WHERE month = (SELECT m FROM last)"""

FLAGGED_VOLUME_PROFILE = with_(PRICES, RETURNS, ROBUST_Z) + f"""
, f AS (SELECT DISTINCT {PRICE_KEY} AS k FROM z WHERE abs(robust_z) > 5.0),
rv AS (SELECT {PRICE_KEY} AS k, volume / nullif(avg(volume) OVER (PARTITION BY ticker ORDER BY date
              ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING), 0) AS vx FROM prices)
SELECT CASE WHEN f.k IS NOT NULL THEN 'flagged move' ELSE 'every other day' END AS days,
       CAST(count(*) AS BIGINT) AS n, {rnd('avg(vx)', 2)} AS avg_volume_x,
       {rnd('100.0 * count(*) FILTER (WHERE vx >= 2) / count(*)', 1)} AS pct_at_2x_or_more
FROM rv LEFT JOIN f USING (k) WHERE vx IS NOT NULL GROUP BY 1"""

EXPLAINED_MOVE_SHARE = f"""SELECT CAST(count(*) AS BIGINT) AS flagged, CAST(coalesce(sum(e), 0) AS BIGINT) AS explained,
  {rnd('100.0 * coalesce(sum(e), 0) / nullif(count(*), 0)', 1)} AS pct_explained
FROM (SELECT date, ticker, max(CASE WHEN kind <> 'UNEXPLAINED' THEN 1 ELSE 0 END) AS e
      FROM ({EVENT_ATTRIBUTION}) GROUP BY 1, 2)"""

CUSTOM_RULE_CHECK = with_(PRICES, COMPANIES) + """
, t AS (SELECT count(*) AS n, count(*) FILTER (WHERE market_cap IS NULL) AS f FROM companies)
SELECT CAST(1 AS BIGINT) AS run_id, 'companies.market_cap_present' AS check_id, 'companies' AS table_name,
       'completeness' AS dimension, 'warning' AS severity, CAST(n AS BIGINT) AS rows_checked,
       CAST(f AS BIGINT) AS rows_failed,
       CASE WHEN n = 0 THEN 0.0 ELSE 1.0 - f / n END AS pass_rate, CAST(0.95 AS DOUBLE) AS threshold,
       CASE WHEN (CASE WHEN n = 0 THEN 0.0 ELSE 1.0 - f / n END) >= 0.95 THEN 'PASS' ELSE 'WARN' END AS status
FROM t"""

REFERENCE_SQL.update({
    "ingest_price_files": INGEST_PRICE_FILES,
    "build_company_dimension": BUILD_COMPANY_DIMENSION,
    "ingest_property_sales": INGEST_PROPERTY_SALES,
    "load_snapshot": LOAD_SNAPSHOT,
    "feed_stream_monthly_volume": FEED_STREAM_MONTHLY_VOLUME,
    "sector_correlation": SECTOR_CORRELATION,
    "change_correlation": CHANGE_CORRELATION,
    "index_year_change": INDEX_YEAR_CHANGE,
    "flagged_volume_profile": FLAGGED_VOLUME_PROFILE,
    "explained_move_share": EXPLAINED_MOVE_SHARE,
    "custom_rule_check": CUSTOM_RULE_CHECK,
})


# Unrounded, but computed with exact operations in both engines (an integer
# sum and one division; exact medians), so the values agree to the last bit.
RELATIVE_VOLUME = with_(PRICES) + """SELECT ticker, date,
  volume / nullif(avg(volume) OVER (PARTITION BY ticker ORDER BY date
                                    ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING), 0) AS volume_x
FROM prices"""

ROBUST_RETURN_Z = with_(PRICES, RETURNS, ROBUST_Z) + "SELECT ticker, date, daily_return, robust_z FROM z"

REFERENCE_SQL.update({"relative_volume": RELATIVE_VOLUME, "robust_return_z": ROBUST_RETURN_Z})


FEED_MONTH_REVISIONS = with_(FEED_CLEAN) + f"""
, k AS (SELECT strftime(sale_date, '%Y-%m') AS month, sale_date,
               CAST(timezone('UTC', min(fetched_at)) AS DATE) AS day
        FROM fc WHERE sale_price >= 10000 AND gross_sqft > 0
        GROUP BY borough, neighborhood, sale_date, sale_price, gross_sqft)
SELECT month, CAST(count(*) AS BIGINT) AS sales,
       CAST(count(*) FILTER (WHERE day > last_day(sale_date)) AS BIGINT) AS revised,
       {rnd('100.0 * count(*) FILTER (WHERE day > last_day(sale_date)) / count(*)', 1)} AS pct_revised
FROM k GROUP BY 1 ORDER BY 1"""

REFERENCE_SQL["feed_month_revisions"] = FEED_MONTH_REVISIONS


def load_all() -> dict[str, str]:
    return dict(REFERENCE_SQL)
