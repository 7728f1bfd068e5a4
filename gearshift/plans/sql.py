"""Reference SQL (DuckDB dialect) stating what the named queries return.

Each constant is a complete query over tables registered as views under their
own names (``listing_rows``, ``stored_listings``, ...).  The test suite runs
them with DuckDB and compares the results with the Spark queries; they are
checks, not part of the Spark execution path.
"""

from __future__ import annotations


def _num(col: str) -> str:
    return (f"TRY_CAST(replace(replace(regexp_replace(regexp_replace({col}, '[^0-9.,\\-]', '', 'g'), "
            f"'\\.0$', ''), '.', ''), ',', '.') AS DOUBLE)")


def _date(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN TRY_CAST({col} AS DATE) END"


def _text(col: str) -> str:
    return f"lower(regexp_replace({col}, '^\\s+|\\s+$', '', 'g'))"


def _flag(col: str) -> str:
    return f"coalesce({_text(col)} IN ('1', 'true', 'yes', 'y', 'si', 'sì'), false)"


COERCE_LISTINGS = f"""
SELECT {_date('listing_date')} AS listing_date, {_date('snapshot_date')} AS snapshot_date,
       {_text('source')} AS source, {_text('brand')} AS brand, {_text('model')} AS model,
       {_num('year')} AS year, {_num('km')} AS km, {_num('engine_cc')} AS engine_cc,
       {_num('price')} AS price, {_text('region')} AS region, {_text('province')} AS province,
       {_text('seller_type')} AS seller_type, {_flag('is_2stroke')} AS is_2stroke,
       {_num('condition_score')} AS condition_score, {_flag('has_documents')} AS has_documents,
       url, archive_url, source_page
FROM listing_rows
"""

VALID_LISTINGS = f"""
SELECT * FROM ({COERCE_LISTINGS})
WHERE listing_date IS NOT NULL AND year IS NOT NULL AND price IS NOT NULL
  AND price > 0 AND year BETWEEN 1960 AND 2026
"""

LISTING_FEATURES = f"""
SELECT *, CASE WHEN is_vintage THEN 'vintage' WHEN is_youngtimer THEN 'youngtimer' ELSE 'modern' END
          AS market_segment,
       listing_date AS observation_date
FROM (
  SELECT *, greatest(2026 - year, 0.0) AS age,
         km / greatest(greatest(2026 - year, 0.0), 1.0) AS km_per_year,
         CASE WHEN engine_cc <> 0 THEN price / engine_cc END AS price_per_cc,
         year < 1995 AS is_vintage, year >= 1995 AND year < 2010 AS is_youngtimer
  FROM ({VALID_LISTINGS})
)
"""

SEASONAL_FEATURES = f"""
SELECT *, CASE WHEN month(observation_date) IN (12, 1, 2) THEN 'winter'
               WHEN month(observation_date) IN (3, 4, 5) THEN 'spring'
               WHEN month(observation_date) IN (6, 7, 8) THEN 'summer' ELSE 'autumn' END AS season,
       month(observation_date) BETWEEN 4 AND 10 AS riding_season
FROM ({LISTING_FEATURES})
"""

CLEAN_LISTINGS = SEASONAL_FEATURES

_CORE = "(market_segment = 'modern' AND engine_cc BETWEEN 250 AND 500 AND price BETWEEN 1000 AND 20000)"

CORE_MARKET = f"SELECT * FROM ({CLEAN_LISTINGS}) WHERE coalesce({_CORE}, false)"

_AGE_BAND = ("CASE WHEN age > -1 AND age <= 2 THEN '0-2' WHEN age > 2 AND age <= 5 THEN '3-5' "
             "WHEN age > 5 AND age <= 10 THEN '6-10' WHEN age > 10 AND age <= 20 THEN '11-20' "
             "WHEN age > 20 AND age <= 100 THEN '20+' END")
_KM_BAND = ("CASE WHEN km > -1 AND km <= 5000 THEN '0-5k' WHEN km > 5000 AND km <= 10000 THEN '5-10k' "
            "WHEN km > 10000 AND km <= 15000 THEN '10-15k' WHEN km > 15000 AND km <= 1000000 THEN '15k+' END")

ASSIGN_CLUSTERS = f"""
SELECT *, age_band || '__' || km_band AS cluster_id FROM (
  SELECT *, {_AGE_BAND} AS age_band, {_KM_BAND} AS km_band FROM ({CORE_MARKET})
) WHERE age_band IS NOT NULL AND km_band IS NOT NULL
"""

CLASSIFY_LISTINGS = f"""
SELECT *, CASE WHEN coalesce({_CORE}, false) THEN 'core modern 250-500'
               WHEN engine_cc IN (690, 701) THEN 'maxi 690/701'
               WHEN market_segment IN ('vintage', 'youngtimer') THEN market_segment
               ELSE 'other modern' END AS motorcycle_type
FROM ({CLEAN_LISTINGS})
"""

ASSIGN_SEGMENTS = f"""
WITH c AS ({CLEAN_LISTINGS})
SELECT *, 'full_market' AS selected_segment FROM c
UNION ALL SELECT *, 'core_modern_enduro_250_500' FROM c WHERE coalesce({_CORE}, false)
UNION ALL SELECT *, 'maxi_enduro_690_701' FROM c WHERE engine_cc IN (690, 701) AND price BETWEEN 1000 AND 25000
UNION ALL SELECT *, 'vintage_epoca' FROM c
  WHERE market_segment IN ('vintage', 'youngtimer') AND price BETWEEN 500 AND 30000
"""

_STATS = """count(*) AS listings_count, quantile_cont(price, 0.5) AS median_price, avg(price) AS avg_price,
       quantile_cont(price, 0.25) AS q25_price, quantile_cont(price, 0.75) AS q75_price,
       avg(km) AS avg_km, avg(age) AS avg_age"""

GROUP_SUMMARY = f"""
SELECT 'brand' AS group_type, brand AS period_label, {_STATS}
FROM ({CLEAN_LISTINGS}) WHERE brand IS NOT NULL GROUP BY brand
"""

SEASONAL_SUMMARY = f"""
WITH c AS ({CLEAN_LISTINGS})
SELECT 'riding_period' AS group_type,
       CASE WHEN riding_season THEN 'riding_season_apr_oct' ELSE 'off_season_nov_mar' END AS period_label,
       {_STATS}
FROM c GROUP BY 2
UNION ALL
SELECT 'season', season, {_STATS} FROM c GROUP BY season
"""


def _market_series(period: str) -> str:
    return f"""
SELECT period, avg(price) AS avg_price, quantile_cont(price, 0.5) AS median_price,
       count(*) AS listings_count, avg(km) AS avg_km, avg(age) AS avg_age,
       avg(is_vintage::DOUBLE) AS vintage_share, avg(is_youngtimer::DOUBLE) AS youngtimer_share,
       avg(is_2stroke::DOUBLE) AS two_stroke_share,
       CAST(weekofyear(period) AS INTEGER) AS week_number, CAST(month(period) AS INTEGER) AS month
FROM (SELECT *, {period} AS period FROM ({CLEAN_LISTINGS}))
GROUP BY period
"""


# Monthly series per brand and region, for listings where both are known.
KEYED_MARKET_SERIES = f"""
SELECT brand, region, last_day(observation_date) AS period, avg(price) AS avg_price,
       quantile_cont(price, 0.5) AS median_price, count(*) AS listings_count, avg(km) AS avg_km,
       avg(age) AS avg_age, avg(is_vintage::DOUBLE) AS vintage_share,
       avg(is_youngtimer::DOUBLE) AS youngtimer_share, avg(is_2stroke::DOUBLE) AS two_stroke_share,
       CAST(weekofyear(last_day(observation_date)) AS INTEGER) AS week_number,
       CAST(month(last_day(observation_date)) AS INTEGER) AS month
FROM ({CLEAN_LISTINGS})
WHERE brand IS NOT NULL AND brand <> '' AND region IS NOT NULL AND region <> ''
GROUP BY brand, region, last_day(observation_date)
"""

WEEKLY_MARKET_SERIES = _market_series(
    "CAST(observation_date + INTERVAL (CAST((7 - isodow(observation_date)) AS INTEGER)) DAY AS DATE)")
MONTHLY_MARKET_SERIES = _market_series("last_day(observation_date)")

SEGMENT_MONTHLY = f"""
SELECT selected_segment, period, count(*) AS listings_count, quantile_cont(price, 0.5) AS median_price,
       avg(price) AS avg_price, quantile_cont(price, 0.25) AS q25_price, quantile_cont(price, 0.75) AS q75_price,
       min(price) AS min_price, max(price) AS max_price, avg(age) AS avg_age, avg(km) AS avg_km,
       count(*) >= 10 AS is_reliable_month,
       quantile_cont(price, 0.75) - quantile_cont(price, 0.25) AS iqr_price
FROM (SELECT *, last_day(observation_date) AS period FROM ({ASSIGN_SEGMENTS}))
GROUP BY selected_segment, period
"""

SEGMENT_SUMMARY_NO_DEFINITION = f"""
WITH m AS ({SEGMENT_MONTHLY})
SELECT selected_segment, count(*) AS months_with_data,
       count(*) FILTER (WHERE is_reliable_month) AS reliable_months_min10,
       min(period) AS first_month, max(period) AS last_month,
       CAST(sum(listings_count) AS BIGINT) AS total_listings,
       coalesce(quantile_cont(median_price, 0.5) FILTER (WHERE is_reliable_month),
                quantile_cont(median_price, 0.5)) AS median_of_monthly_medians,
       arg_min(period, (median_price, period)) FILTER (WHERE is_reliable_month) AS lowest_reliable_month,
       min(median_price) FILTER (WHERE is_reliable_month) AS lowest_reliable_median,
       arg_min(period, (-median_price, period)) FILTER (WHERE is_reliable_month) AS highest_reliable_month,
       max(median_price) FILTER (WHERE is_reliable_month) AS highest_reliable_median
FROM m GROUP BY selected_segment
"""

CORE_SERIES = f"""
SELECT period, listings_count, median_price, avg_price, q25_price, q75_price, min_price, max_price,
       avg_age, avg_km, is_reliable_month, CAST(weekofyear(period) AS INTEGER) AS week_number,
       CAST(month(period) AS INTEGER) AS month
FROM ({SEGMENT_MONTHLY}) WHERE selected_segment = 'core_modern_enduro_250_500'
"""

RECENT_RELIABLE_MONTHS = f"""
SELECT period, listings_count, median_price FROM (
  SELECT * FROM ({SEGMENT_MONTHLY})
  WHERE selected_segment = 'core_modern_enduro_250_500' AND is_reliable_month
  ORDER BY period DESC LIMIT 8)
"""

SMOOTHED_SEGMENT_SERIES = f"""
SELECT selected_segment, period, median_price,
       quantile_cont(median_price, 0.5) OVER (PARTITION BY selected_segment ORDER BY period
                                               ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS smoothed_median
FROM ({SEGMENT_MONTHLY})
WHERE selected_segment = 'full_market'
   OR (selected_segment = 'core_modern_enduro_250_500' AND is_reliable_month)
"""

_GRID = """(SELECT * FROM (VALUES ('0-2'), ('3-5'), ('6-10'), ('11-20'), ('20+')) a(age_band)
           CROSS JOIN (VALUES ('0-5k'), ('5-10k'), ('10-15k'), ('15k+')) k(km_band))"""

CLUSTER_SUMMARY = f"""
WITH s AS (
  SELECT age_band, km_band, count(*) AS n, quantile_cont(price, 0.5) AS median_price, avg(price) AS avg_price,
         quantile_cont(price, 0.25) AS q25_price, quantile_cont(price, 0.75) AS q75_price,
         min(price) AS min_price, max(price) AS max_price, avg(age) AS avg_age, avg(km) AS avg_km
  FROM ({ASSIGN_CLUSTERS}) GROUP BY age_band, km_band
)
SELECT g.age_band, g.km_band, coalesce(n, 0) AS listings_count, median_price, avg_price, q25_price, q75_price,
       min_price, max_price, avg_age, avg_km, q75_price - q25_price AS iqr_price,
       CASE WHEN coalesce(n, 0) >= 20 THEN 'strong' WHEN coalesce(n, 0) >= 1 THEN 'weak' ELSE 'empty' END
         AS coverage_status,
       coalesce(n, 0) BETWEEN 1 AND 19 AS needs_more_observations,
       CAST(greatest(20 - coalesce(n, 0), 0) AS BIGINT) AS rows_needed_to_min20
FROM {_GRID} g LEFT JOIN s USING (age_band, km_band)
"""

CLUSTER_SERIES = f"""
SELECT age_band, km_band, period, quantile_cont(price, 0.5) AS median_price, avg(price) AS avg_price,
       count(*) AS listings_count, avg(km) AS avg_km, avg(age) AS avg_age,
       age_band || '__' || km_band AS cluster_id, CAST(weekofyear(period) AS INTEGER) AS week_number,
       CAST(month(period) AS INTEGER) AS month,
       CASE WHEN month(period) BETWEEN 4 AND 10 THEN 1.0 ELSE 0.0 END AS riding_season_share
FROM (SELECT *, last_day(observation_date) AS period FROM ({ASSIGN_CLUSTERS}))
GROUP BY age_band, km_band, period
"""

ELIGIBLE_SERIES = f"""
SELECT cluster_id, count(DISTINCT period) AS real_months, CAST(sum(listings_count) AS BIGINT) AS total_listings
FROM ({CLUSTER_SERIES}) WHERE listings_count > 0
GROUP BY cluster_id HAVING count(DISTINCT period) >= 20
"""

COVERAGE_COUNTS = f"""
SELECT count(*) FILTER (WHERE coverage_status = 'strong') AS strong_cells,
       count(*) FILTER (WHERE coverage_status = 'weak') AS weak_cells,
       count(*) FILTER (WHERE coverage_status = 'empty') AS empty_cells
FROM ({CLUSTER_SUMMARY})
"""

BUYING_ADVICE_NO_NOTE = f"""
WITH s AS (SELECT * FROM ({CLUSTER_SUMMARY}) WHERE listings_count > 0),
b AS (SELECT coalesce(quantile_cont(median_price, 0.5) FILTER (WHERE coverage_status = 'strong'),
                      quantile_cont(median_price, 0.5)) AS baseline FROM s)
SELECT age_band, km_band, listings_count, coverage_status, median_price, q25_price, q75_price,
       baseline - median_price AS discount_vs_core_baseline,
       100.0 * (baseline - median_price) / baseline AS relative_discount_pct,
       CASE WHEN 100.0 * (baseline - median_price) / baseline >= 20 THEN 'cheap'
            WHEN 100.0 * (baseline - median_price) / baseline >= 8 THEN 'fair'
            WHEN 100.0 * (baseline - median_price) / baseline <= -15 THEN 'expensive' ELSE 'normal' END
         AS value_label
FROM s, b
"""

PRICE_PROFILE = f"""
WITH c AS ({CLEAN_LISTINGS}), p AS (SELECT quantile_cont(price, 0.99) AS p99 FROM c)
SELECT quantile_cont(price, 0.5) AS median_price, avg(price) AS mean_price, any_value(p99) AS p99_price,
       count(*) FILTER (WHERE price > p99) AS above_p99_count
FROM c, p
"""

PRICE_HISTOGRAM = f"""
WITH c AS ({CLASSIFY_LISTINGS}), p AS (SELECT quantile_cont(price, 0.99) AS p99 FROM c),
b0 AS (SELECT motorcycle_type, count(*) AS type_count, min(price) FILTER (WHERE price <= p99) AS lo,
              max(price) FILTER (WHERE price <= p99) AS hi
       FROM c, p GROUP BY motorcycle_type),
b AS (SELECT motorcycle_type, type_count,
             CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END AS lo, CASE WHEN lo = hi THEN hi + 0.5 ELSE hi END AS hi
      FROM b0 WHERE lo IS NOT NULL),
h AS (SELECT c.motorcycle_type,
             CAST(least(floor((price - lo) * 24 / (hi - lo)), 23) AS INTEGER) AS bin, count(*) AS n
      FROM c, p, b WHERE c.motorcycle_type = b.motorcycle_type AND price <= p99 GROUP BY ALL)
SELECT b.motorcycle_type, CAST(g.bin AS INTEGER) AS bin, lo + g.bin * ((hi - lo) / 24) AS bin_low,
       lo + (g.bin + 1) * ((hi - lo) / 24) AS bin_high, coalesce(h.n, 0) AS count, type_count
FROM b CROSS JOIN range(0, 24) g(bin)
LEFT JOIN h ON h.motorcycle_type = b.motorcycle_type AND h.bin = g.bin
"""

BAND_BOX_STATS = f"""
WITH r AS (SELECT 'age' AS dimension, age_band AS band, price FROM ({ASSIGN_CLUSTERS})
           UNION ALL SELECT 'km', km_band, price FROM ({ASSIGN_CLUSTERS})),
q AS (SELECT dimension, band, count(*) AS count, quantile_cont(price, 0.25) AS q1,
             quantile_cont(price, 0.5) AS median, quantile_cont(price, 0.75) AS q3
      FROM r GROUP BY dimension, band)
SELECT q.dimension, q.band, any_value(count) AS count, any_value(q1) AS q1, any_value(median) AS median,
       any_value(q3) AS q3,
       least(min(price) FILTER (WHERE price >= q1 - 1.5 * (q3 - q1)), any_value(q1)) AS whisker_low,
       greatest(max(price) FILTER (WHERE price <= q3 + 1.5 * (q3 - q1)), any_value(q3)) AS whisker_high
FROM q JOIN r USING (dimension, band) GROUP BY q.dimension, q.band
"""

SMOOTHED_TYPE_SERIES = f"""
WITH m AS (SELECT motorcycle_type, last_day(observation_date) AS period, quantile_cont(price, 0.5) AS median_price,
                  count(*) AS n
           FROM ({CLASSIFY_LISTINGS}) GROUP BY ALL),
k AS (SELECT *, sum(n) OVER (PARTITION BY motorcycle_type) AS type_n FROM m)
SELECT motorcycle_type, period, median_price,
       quantile_cont(median_price, 0.5) OVER (PARTITION BY motorcycle_type ORDER BY period
                                               ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS smoothed_median
FROM k WHERE type_n >= 20
"""


def _segment_definitions() -> str:
    from gearshift.config import SEGMENTS
    rows = ", ".join("('{}', '{}')".format(s.name, s.definition.replace("'", "''")) for s in SEGMENTS)
    return f"(VALUES {rows}) d(selected_segment, definition)"


SEGMENT_SUMMARY = f"""
SELECT s.selected_segment, d.definition, s.* EXCLUDE (selected_segment)
FROM ({SEGMENT_SUMMARY_NO_DEFINITION}) s LEFT JOIN {_segment_definitions()} USING (selected_segment)
"""


def _advice_note() -> str:
    from gearshift.operators.recommend import ADVICE_NOTES
    q = {k: v.replace("'", "''") for k, v in ADVICE_NOTES.items()}
    return (f"CASE WHEN coverage_status = 'weak' THEN '{q['weak']}' "
            + " ".join(f"WHEN value_label = '{k}' THEN '{q[k]}'" for k in ("cheap", "fair", "expensive", "normal"))
            + " END")


BUYING_ADVICE = f"SELECT *, {_advice_note()} AS buying_note FROM ({BUYING_ADVICE_NO_NOTE})"

TOP_BUYING_ADVICE = f"""
SELECT age_band, km_band, listings_count, coverage_status, median_price, relative_discount_pct, value_label,
       buying_note
FROM ({BUYING_ADVICE})
ORDER BY value_label, relative_discount_pct DESC,
         list_position(['0-2', '3-5', '6-10', '11-20', '20+'], age_band),
         list_position(['0-5k', '5-10k', '10-15k', '15k+'], km_band)
LIMIT 8
"""

PRICE_AGE_TREND = f"""
WITH p AS (SELECT quantile_cont(price, 0.99) AS p99 FROM ({CLEAN_LISTINGS})),
r AS (SELECT age, price FROM ({CORE_MARKET}), p WHERE price <= p99)
SELECT CASE WHEN count(*) >= 2 AND var_pop(age) > 0 THEN regr_slope(price, age) END AS slope,
       CASE WHEN count(*) >= 2 AND var_pop(age) > 0 THEN regr_intercept(price, age) END AS intercept,
       count(*) AS n, min(age) AS min_age, max(age) AS max_age
FROM r
"""

PREPARE_SERIES = f"""
SELECT *, 0.0 AS vintage_share, 0.0 AS youngtimer_share, 0.0 AS two_stroke_share FROM ({CLUSTER_SERIES})
"""

_MARKET_LAGGED = f"""
SELECT period, median_price, avg_price,
       lag(median_price, 1) OVER w AS median_price_lag_1, lag(median_price, 2) OVER w AS median_price_lag_2,
       lag(median_price, 3) OVER w AS median_price_lag_3, lag(median_price, 4) OVER w AS median_price_lag_4,
       CASE WHEN count(median_price) OVER p = 4 THEN avg(median_price) OVER p END AS rolling_mean_4,
       CASE WHEN count(median_price) OVER p = 4 THEN stddev_samp(median_price) OVER p END AS rolling_std_4,
       listings_count, avg_km, avg_age, vintage_share, youngtimer_share, two_stroke_share, month, week_number
FROM ({MONTHLY_MARKET_SERIES})
WINDOW w AS (ORDER BY period), p AS (ORDER BY period ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)
"""

LAG_FEATURES = f"""
SELECT * FROM ({_MARKET_LAGGED}) l WHERE COLUMNS(*) IS NOT NULL
"""

_MARKET_SPLIT = f"""
SELECT *, CASE WHEN rn <= t THEN 'train' ELSE 'test' END AS split, CASE WHEN rn > t THEN rn - t END AS step
FROM (SELECT *, CAST(least(greatest(floor(n * 0.8::DOUBLE), 1), n - 1) AS BIGINT) AS t
      FROM (SELECT *, count(*) OVER () AS n, row_number() OVER (ORDER BY period) AS rn FROM ({LAG_FEATURES})))
WHERE n >= 10
"""

CHRONOLOGICAL_SPLIT = f"SELECT period, split FROM ({_MARKET_SPLIT})"

_CELL_FRAME_COLUMNS = ("cluster_id", "period", "median_price", "age_band", "km_band", "avg_price",
                       "median_price_lag_1", "median_price_lag_2", "median_price_lag_3", "rolling_mean_4",
                       "rolling_std_4", "listings_count", "avg_km", "avg_age", "vintage_share",
                       "youngtimer_share", "two_stroke_share", "riding_season_share", "month", "week_number")
_SUPERVISED = " AND ".join(f"{c} IS NOT NULL" for c in _CELL_FRAME_COLUMNS)

_CELL_FRAME = f"""
WITH s AS (
  SELECT * FROM (SELECT *, count(*) FILTER (WHERE listings_count > 0) OVER (PARTITION BY cluster_id) AS months
                 FROM ({PREPARE_SERIES})) WHERE months >= 20),
l AS (
  SELECT cluster_id, period, median_price, age_band, km_band, avg_price,
         lag(median_price, 1) OVER w AS median_price_lag_1, lag(median_price, 2) OVER w AS median_price_lag_2,
         lag(median_price, 3) OVER w AS median_price_lag_3,
         CASE WHEN count(median_price) OVER p = 4 THEN avg(median_price) OVER p END AS rolling_mean_4,
         CASE WHEN count(median_price) OVER p = 4 THEN stddev_samp(median_price) OVER p END AS rolling_std_4,
         listings_count, avg_km, avg_age, vintage_share, youngtimer_share, two_stroke_share,
         riding_season_share, month, week_number
  FROM s
  WINDOW w AS (PARTITION BY cluster_id ORDER BY period),
         p AS (PARTITION BY cluster_id ORDER BY period ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)),
f AS (SELECT *, {_SUPERVISED} AS sup FROM l)
SELECT * FROM (SELECT *, count(*) FILTER (WHERE sup) OVER (PARTITION BY cluster_id) AS n_sup FROM f)
WHERE n_sup >= 12
"""

_CELL_SPLIT = f"""
SELECT *, CASE WHEN rn <= t THEN 'train' ELSE 'test' END AS split, CASE WHEN rn > t THEN rn - t END AS step
FROM (SELECT *, CAST(least(greatest(floor(n * 0.8::DOUBLE), 1), n - 1) AS BIGINT) AS t
      FROM (SELECT *, count(*) OVER (PARTITION BY cluster_id) AS n,
                   row_number() OVER (PARTITION BY cluster_id ORDER BY period) AS rn
            FROM ({_CELL_FRAME}) WHERE sup))
"""

_CELL_TRAIN = f"""
SELECT cluster_id, list(median_price ORDER BY period) AS tr FROM ({_CELL_SPLIT}) WHERE split = 'train'
GROUP BY cluster_id
"""

SEASONAL_NAIVE_BACKTEST = f"""
SELECT s.cluster_id, s.period, s.median_price AS actual,
       list_slice(tr, len(tr) - least(len(tr), 4) + 1, len(tr))[((step - 1) % least(len(tr), 4)) + 1]
         AS predicted,
       CAST(step AS INTEGER) AS step
FROM ({_CELL_SPLIT}) s JOIN ({_CELL_TRAIN}) t USING (cluster_id) WHERE split = 'test'
"""

_SES = "list_reduce(tr[2:], lambda acc, x: 0.35::DOUBLE * x + 0.65::DOUBLE * acc, tr[1])"

EXPONENTIAL_SMOOTHING_BACKTEST = f"""
SELECT s.cluster_id, s.period, s.median_price AS actual, {_SES} AS predicted, CAST(step AS INTEGER) AS step
FROM ({_CELL_SPLIT}) s JOIN ({_CELL_TRAIN}) t USING (cluster_id) WHERE split = 'test'
"""


def _metrics(preds: str, keys: str) -> str:
    by = f"{keys}, model" if keys else "model"
    return f"""
SELECT {by}, avg(abs(e)) AS MAE, sqrt(avg(e * e)) AS RMSE,
       100.0 * avg(abs(e / actual)) FILTER (WHERE actual <> 0) AS MAPE,
       CASE WHEN sum(dev * dev) <> 0 THEN 1.0 - sum(e * e) / sum(dev * dev) END AS R2
FROM (SELECT *, actual - predicted AS e, actual - avg(actual) OVER (PARTITION BY {by}) AS dev FROM ({preds}))
GROUP BY {by}
"""


BASELINE_METRICS = _metrics(
    f"SELECT *, 'seasonal_naive' AS model FROM ({SEASONAL_NAIVE_BACKTEST}) "
    f"UNION ALL SELECT *, 'exponential_smoothing' FROM ({EXPONENTIAL_SMOOTHING_BACKTEST})",
    "cluster_id")

_MARKET_TRAIN = f"SELECT list(median_price ORDER BY period) AS tr FROM ({_MARKET_SPLIT}) WHERE split = 'train'"

COMPARE_BASELINE_ERRORS = f"""
WITH RECURSIVE e AS (
  SELECT abs(s.median_price - list_slice(tr, len(tr) - least(len(tr), 4) + 1, len(tr))
             [((step - 1) % least(len(tr), 4)) + 1]) AS ea,
         abs(s.median_price - {_SES}) AS eb
  FROM ({_MARKET_SPLIT}) s, ({_MARKET_TRAIN}) t WHERE split = 'test'),
w AS (SELECT count(*) FILTER (WHERE ea < eb) AS wins_a, count(*) FILTER (WHERE eb < ea) AS wins_b,
             count(*) FILTER (WHERE ea = eb) AS ties, avg(ea - eb) AS d FROM e HAVING count(*) > 0),
b(i, c, total) AS (
  SELECT 0, 1.0::DOUBLE, 0.0::DOUBLE
  UNION ALL SELECT b.i + 1, b.c * CAST(w.wins_a + w.wins_b - b.i AS DOUBLE) / CAST(b.i + 1 AS DOUBLE), b.total + b.c
  FROM b, w WHERE b.i <= least(w.wins_a, w.wins_b))
SELECT 'seasonal_naive' AS model_a, 'exponential_smoothing' AS model_b,
       CASE WHEN d < 0 THEN 'seasonal_naive' WHEN d > 0 THEN 'exponential_smoothing' ELSE 'tie' END
         AS better_model_by_mean_abs_error,
       d AS mean_abs_error_diff_a_minus_b, wins_a, wins_b, ties,
       CASE WHEN wins_a + wins_b = 0 THEN 1.0
            ELSE least(1.0, 2.0 * ((SELECT total FROM b ORDER BY i DESC LIMIT 1) / pow(2.0, wins_a + wins_b)))
       END AS sign_test_p_value
FROM w
"""

SMOOTHING_FUTURE_WINDOWS = f"""
WITH h AS (SELECT cluster_id, list(median_price ORDER BY period) AS tr,
                  quantile_cont(median_price, 0.5) AS base
           FROM ({_CELL_FRAME}) GROUP BY cluster_id),
p AS (SELECT cluster_id, {_SES} AS pred, base FROM h),
m AS (SELECT last_day(DATE '2026-06-01' + INTERVAL (i) MONTH) AS period FROM range(0, 7) r(i))
SELECT cluster_id, CAST(period AS DATE) AS period, pred AS predicted_median_price,
       base AS historical_cluster_median, base - pred AS buy_score,
       CASE WHEN base = 0 THEN 0.0 ELSE 100.0 * (base - pred) / base END AS buy_score_pct,
       CASE WHEN base = 0 THEN 'neutral'
            WHEN 100.0 * (base - pred) / base >= 10 THEN 'strong_buy'
            WHEN 100.0 * (base - pred) / base >= 3 THEN 'good_buy'
            WHEN 100.0 * (base - pred) / base <= -10 THEN 'avoid_expensive' ELSE 'neutral' END AS recommendation,
       'exponential_smoothing' AS model_used
FROM p, m
"""

EXPAND_TARGETS = """
SELECT 3 * start_ordinal + k AS target_ordinal, start_ordinal, url || suffix AS url
FROM start_pages, (VALUES (0, ''), (1, '/pagina-2'), (2, '/pagina-3')) s(k, suffix)
"""

FILTER_CAPTURES = """
SELECT source_page, timestamp, original, digest,
       'https://archive.example/web/' || timestamp || '/' || original AS replay_url
FROM (SELECT *, lag(digest) OVER (PARTITION BY source_page ORDER BY timestamp, digest) AS prev
      FROM capture_index
      WHERE statuscode = '200' AND mimetype = 'text/html' AND regexp_full_match(timestamp, '\\d{14}')
        AND CAST(substr(timestamp, 1, 4) AS INTEGER) BETWEEN 2020 AND 2026)
WHERE prev IS NULL OR prev <> digest
"""

SAMPLE_CAPTURES = f"""
SELECT source_page, timestamp, original, digest, replay_url, position FROM (
  SELECT *, row_number() OVER (PARTITION BY source_page ORDER BY timestamp, digest) - 1 AS position,
         count(*) OVER (PARTITION BY source_page) AS n
  FROM ({FILTER_CAPTURES}))
WHERE n <= 6 OR list_contains(list_transform(range(0, 6), lambda i: round_even(i * ((n - 1) / 5.0), 0)), position)
"""

ATTACH_REGION = """
SELECT l.* REPLACE (p.region AS region)
FROM listing_rows l LEFT JOIN provinces p ON lower(regexp_replace(l.province, '^\\s+|\\s+$', '', 'g')) = p.province
"""

_BATCH_FIRST = """
SELECT * EXCLUDE (arrival, rk) FROM (
  SELECT *, row_number() OVER (PARTITION BY snapshot_date, url ORDER BY arrival) AS rk
  FROM (SELECT *, row_number() OVER () AS arrival FROM listing_rows))
WHERE rk = 1
"""

APPEND_NEW_LISTINGS = f"""
SELECT * FROM stored_listings
UNION ALL
SELECT b.* FROM ({_BATCH_FIRST}) b
WHERE NOT EXISTS (SELECT 1 FROM stored_listings s
                  WHERE s.url = b.url AND s.snapshot_date IS NOT DISTINCT FROM b.snapshot_date)
"""

CONSOLIDATE_LISTINGS = """
SELECT listing_date,
       CASE WHEN regexp_full_match(listing_date, '\\d{4}-\\d{2}-\\d{2}')
            THEN strftime(last_day(TRY_CAST(listing_date AS DATE)), '%Y-%m-%d') END AS snapshot_date,
       source, brand, model, year, km, engine_cc, price, region, province, seller_type, is_2stroke,
       condition_score, has_documents
FROM stored_listings
"""

STREAM_CELL_MONTH_COUNTS = f"SELECT cluster_id, period, listings_count, avg_price FROM ({CLUSTER_SERIES})"

# One row per advert over its sightings; a sighting is a snapshot date with its lowest price.
ADVERT_LIFECYCLES = f"""
WITH d AS (SELECT url, snapshot_date, min(price) AS price FROM ({CLEAN_LISTINGS})
           WHERE snapshot_date IS NOT NULL GROUP BY url, snapshot_date),
     s AS (SELECT *, lag(price) OVER (PARTITION BY url ORDER BY snapshot_date) AS before FROM d)
SELECT url, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen, count(*) AS sightings,
       CAST(max(snapshot_date) - min(snapshot_date) AS INTEGER) AS days_seen,
       arg_min(price, snapshot_date) AS first_price, arg_max(price, snapshot_date) AS last_price,
       count(*) FILTER (WHERE price < before) AS price_cuts, count(*) FILTER (WHERE price > before) AS price_rises,
       100 * (arg_max(price, snapshot_date) - arg_min(price, snapshot_date)) / arg_min(price, snapshot_date)
         AS price_change_pct
FROM s GROUP BY url
"""

# Adverts seen in the latest snapshot month against the median price of their cell.
SCORE_OPEN_ADVERTS = f"""
WITH c AS (SELECT * FROM ({ASSIGN_CLUSTERS}) WHERE snapshot_date IS NOT NULL),
     ranked AS (SELECT *, row_number() OVER (PARTITION BY url ORDER BY snapshot_date DESC, price, cluster_id) AS place
                FROM c WHERE last_day(snapshot_date) = (SELECT last_day(max(snapshot_date)) FROM c)),
     scored AS (SELECT url, snapshot_date, cluster_id, price, m.median_price AS cell_median_price, coverage_status,
                       100 * (m.median_price - price) / m.median_price AS relative_discount_pct
                FROM ranked r JOIN ({CLUSTER_SUMMARY}) m ON r.cluster_id = m.age_band || '__' || m.km_band
                WHERE place = 1)
SELECT *, CASE WHEN relative_discount_pct >= 20 THEN 'cheap' WHEN relative_discount_pct >= 8 THEN 'fair'
               WHEN relative_discount_pct <= -15 THEN 'expensive' ELSE 'normal' END AS value_label
FROM scored
"""

# Each month of each eligible cell scored with what was known then, and what buying saved against waiting.
BACKTEST_BUY_SCORES = f"""
WITH s AS (SELECT cluster_id, period, median_price FROM ({CLUSTER_SERIES})
           WHERE cluster_id IN (SELECT cluster_id FROM ({ELIGIBLE_SERIES}))),
     m AS (SELECT a.cluster_id, a.period, a.median_price,
                  quantile_cont(b.median_price, 0.5) FILTER (WHERE b.period <= a.period) AS historical_cluster_median,
                  quantile_cont(b.median_price, 0.5) FILTER (
                    WHERE b.period > a.period AND b.period <= last_day(a.period + INTERVAL 7 MONTH)) AS later
           FROM s a JOIN s b USING (cluster_id) GROUP BY ALL),
     p AS (SELECT *, historical_cluster_median - median_price AS buy_score,
                  100 * (historical_cluster_median - median_price) / historical_cluster_median AS buy_score_pct FROM m)
SELECT cluster_id, period, median_price, historical_cluster_median, buy_score, buy_score_pct,
       CASE WHEN buy_score_pct >= 10 THEN 'good_buy_window' WHEN buy_score_pct >= 3 THEN 'slightly_convenient'
            WHEN buy_score_pct <= -10 THEN 'expensive_window' ELSE 'neutral' END AS recommendation,
       later AS later_median_price, 100 * (later - median_price) / median_price AS realised_saving_pct
FROM p
"""

# Rows, repeats, drops by reason and missing fields per source and snapshot month.
LISTING_QUALITY_REPORT = f"""
WITH raw AS (SELECT *, row_number() OVER (PARTITION BY {', '.join(
    c for c in ('listing_date', 'snapshot_date', 'source', 'brand', 'model', 'year', 'km', 'engine_cc', 'price', 'region',
                'province', 'seller_type', 'is_2stroke', 'condition_score', 'has_documents', 'url', 'archive_url',
                'source_page'))}) > 1 AS repeated FROM listing_rows),
     t AS (SELECT {_text('source')} AS source, last_day({_date('snapshot_date')}) AS snapshot_month, repeated,
                  {_date('listing_date')} AS listed, {_num('year')} AS year, {_num('price')} AS price, {_num('km')} AS km,
                  {_num('engine_cc')} AS engine_cc, {_text('province')} AS province FROM raw),
     f AS (SELECT *, CASE WHEN listed IS NULL THEN 'date' WHEN NOT coalesce(year BETWEEN 1960 AND 2026, false) THEN 'year'
                          WHEN NOT coalesce(price > 0, false) THEN 'price' ELSE 'kept' END AS fate FROM t)
SELECT source, snapshot_month, count(*) AS listings_count, count(*) FILTER (WHERE repeated) AS repeated_count,
       count(*) FILTER (WHERE fate = 'kept') AS kept_count, count(*) FILTER (WHERE fate = 'date') AS no_date_count,
       count(*) FILTER (WHERE fate = 'year') AS bad_year_count, count(*) FILTER (WHERE fate = 'price') AS bad_price_count,
       count(*) FILTER (WHERE km IS NULL) AS missing_km_count,
       count(*) FILTER (WHERE coalesce(engine_cc, 0) = 0) AS missing_engine_count,
       count(*) FILTER (WHERE coalesce(province, '') NOT IN (SELECT province FROM provinces)) AS unknown_province_count
FROM f GROUP BY source, snapshot_month
"""

# Monthly price movement split into price and mix over the cells.
PRICE_MIX_INDEX = f"""
WITH s AS (SELECT period, listings_count AS n, median_price AS p,
                  quantile_cont(median_price, 0.5) OVER (PARTITION BY cluster_id) AS base FROM ({CLUSTER_SERIES})),
     l AS (SELECT sum(n * base) / sum(n) AS usual FROM s)
SELECT period, CAST(sum(n) AS BIGINT) AS listings_count, 100 * sum(n * p) / sum(n * base) AS price_index,
       100 * (sum(n * base) / sum(n)) / any_value(usual) AS mix_index,
       100 * (sum(n * p) / sum(n)) / any_value(usual) AS level_index
FROM s, l GROUP BY period
"""

# Prices per region, relative to the median of their cell.
REGION_PRICE_LEVELS = f"""
SELECT p.region, count(*) AS listings_count, quantile_cont(price, 0.5) AS median_price,
       quantile_cont(price / cell, 0.5) AS median_relative_price, 100 * (1 - quantile_cont(price / cell, 0.5)) AS discount_pct
FROM (SELECT province, price, quantile_cont(price, 0.5) OVER (PARTITION BY cluster_id) AS cell FROM ({ASSIGN_CLUSTERS})) c
JOIN provinces p ON c.province = p.province GROUP BY p.region
"""

# The monthly series of the store before and after a batch was merged into it.
REFRESH_MARKET_SERIES = f"""
WITH merged AS ({APPEND_NEW_LISTINGS}),
     now AS (SELECT * FROM (WITH listing_rows AS (SELECT * FROM merged) {MONTHLY_MARKET_SERIES})),
     old AS (SELECT * FROM (WITH listing_rows AS (SELECT * FROM stored_listings) {MONTHLY_MARKET_SERIES}))
SELECT period, now.listings_count, now.median_price, coalesce(old.listings_count, 0) AS previous_listings_count,
       old.median_price AS previous_median_price, now.listings_count <> coalesce(old.listings_count, 0) AS revised
FROM now LEFT JOIN old USING (period)
"""

# Every value that the batch gives otherwise than the store, one row per key and column.
CORRECT_STORED_LISTINGS = f"WITH b AS ({_BATCH_FIRST})" + " UNION ALL ".join(f"""
SELECT s.snapshot_date, s.url, '{c}' AS column_name, s.{c} AS stored_value, b.{c} AS new_value
FROM stored_listings s JOIN b ON s.url = b.url AND s.snapshot_date IS NOT DISTINCT FROM b.snapshot_date
WHERE s.{c} IS DISTINCT FROM b.{c}""" for c in (
    "listing_date", "source", "brand", "model", "year", "km", "engine_cc", "price", "region", "province", "seller_type",
    "is_2stroke", "condition_score", "has_documents", "archive_url", "source_page"))

# Kaplan-Meier estimates of how long adverts stay listed, per cell.
TIME_ON_MARKET = f"""
WITH c AS (SELECT * FROM ({ASSIGN_CLUSTERS}) WHERE snapshot_date IS NOT NULL),
     a AS (SELECT url, max(snapshot_date) AS last_seen, arg_min(cluster_id, (-epoch(snapshot_date), cluster_id)) AS cluster_id,
                  greatest(CAST(max(snapshot_date) - min(listing_date) AS INTEGER), 0) AS days FROM c GROUP BY url),
     o AS (SELECT *, last_day(last_seen) = (SELECT last_day(max(snapshot_date)) FROM c) AS is_open FROM a),
     d AS (SELECT cluster_id, days, count(*) AS n, count(*) FILTER (WHERE is_open) AS open FROM o GROUP BY ALL),
     f AS (SELECT *, 1 - (n - open) / sum(n) OVER (PARTITION BY cluster_id ORDER BY days DESC) AS stay FROM d),
     s AS (SELECT *, product(stay) OVER (PARTITION BY cluster_id ORDER BY days) AS listed FROM f)
SELECT cluster_id, CAST(sum(n) AS BIGINT) AS adverts_count, CAST(sum(open) AS BIGINT) AS open_count,
       min(days) FILTER (WHERE listed <= 0.5 + 1e-9) AS median_days,
       coalesce(min(listed) FILTER (WHERE days <= 30), 1.0::DOUBLE) AS listed_after_30_days,
       coalesce(min(listed) FILTER (WHERE days <= 90), 1.0::DOUBLE) AS listed_after_90_days
FROM s GROUP BY cluster_id
"""

# Adverts of one motorcycle: everything that can be reached over rows with equal traits.
RELISTED_MOTORCYCLES = f"""
WITH RECURSIVE c AS MATERIALIZED (SELECT * FROM ({CLEAN_LISTINGS})),
     t AS MATERIALIZED (SELECT DISTINCT url, min(url) OVER (PARTITION BY brand, model, year, km, province) AS first FROM c
           WHERE km > 0 AND brand <> '' AND model <> '' AND province <> '' AND year IS NOT NULL),
     e AS MATERIALIZED (SELECT url AS a, first AS b FROM t WHERE url <> first UNION SELECT first, url FROM t WHERE url <> first),
     r AS (SELECT DISTINCT url, url AS other FROM c UNION SELECT r.url, e.b FROM r JOIN e ON r.other = e.a),
     m AS (SELECT url, min(other) AS motorcycle_id, count(*) AS adverts_count FROM r GROUP BY url),
     l AS (SELECT url, min(listing_date) AS first_listed FROM c GROUP BY url)
SELECT url, motorcycle_id, adverts_count, first_listed,
       row_number() OVER (PARTITION BY motorcycle_id ORDER BY first_listed, url) AS advert_number
FROM m JOIN l USING (url)
"""

# Future windows of smoothing with the spread of its earlier forecasts.
FUTURE_PRICE_RANGES = f"""
WITH s AS (SELECT cluster_id, median_price, row_number() OVER (PARTITION BY cluster_id ORDER BY period) AS n,
                  list(median_price) OVER (PARTITION BY cluster_id ORDER BY period) AS tr FROM ({CLUSTER_SERIES})),
     l AS (SELECT cluster_id, n, {_SES} AS level FROM s WHERE n >= 12),
     q AS (SELECT l.cluster_id, s.n - l.n AS ahead, s.median_price / level AS ratio
           FROM l JOIN s ON s.cluster_id = l.cluster_id AND s.n > l.n),
     w AS (SELECT *, date_diff('month', DATE '2026-05-01', period) AS ahead FROM ({SMOOTHING_FUTURE_WINDOWS}))
SELECT cluster_id, period, predicted_median_price, historical_cluster_median,
       quantile_cont(predicted_median_price * ratio, 0.1) AS low_price,
       quantile_cont(predicted_median_price * ratio, 0.9) AS high_price,
       avg(CAST(predicted_median_price * ratio < historical_cluster_median - 0.01 AS INTEGER)) AS cheaper_share,
       count(ratio) AS past_forecasts
FROM w LEFT JOIN q USING (cluster_id, ahead) GROUP BY ALL
"""

# Sightings priced below the same advert's sighting before.
PRICE_CUTS = f"""
WITH d AS (SELECT url, snapshot_date, min(price) AS price FROM ({CLEAN_LISTINGS})
           WHERE snapshot_date IS NOT NULL GROUP BY url, snapshot_date),
     s AS (SELECT *, lag(snapshot_date) OVER w AS previous_snapshot_date, lag(price) OVER w AS previous_price
           FROM d WINDOW w AS (PARTITION BY url ORDER BY snapshot_date))
SELECT *, 100 * (previous_price - price) / previous_price AS cut_pct FROM s WHERE price < previous_price
"""
