"""Market jobs: ``job(spark, data_dir) -> DataFrame`` over bars, symbols and companies."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factlens.functions.columns import collapse_spaces
from factlens.operators import market as mk
from factlens.operators.definitions import load_definitions
from factlens.operators.ranking import top_bottom
from factlens.session import store_path
from factlens.sources.tables import Tables
from factlens.sources.versions import publish

AS_OF = dt.date(2026, 12, 31)
PERIOD_START = dt.date(2026, 10, 1)
CUSTOM_STATS = (mk.close_change_pct(), mk.ytd_gain(dt.date(2026, 1, 1)))


def _enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return mk.enrich_prices(t.bars, t.symbols, t.companies)


def _stats(spark: SparkSession, data_dir: str, as_of=AS_OF, rolling_days=mk.DEFAULT_ROLLING_DAYS) -> DataFrame:
    return mk.finance_stats(_enriched(spark, data_dir), as_of, rolling_days)


def clean_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars with vendor zeros as NULL, one row per (code, bar_date)."""
    return mk.clean_prices(Tables(spark, data_dir).bars)


def instrument_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings the market statistics cover."""
    return mk.instrument_universe(Tables(spark, data_dir).symbols).select("code", "exchange", "name", "type")


def enrich_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned bars of covered instruments with names and fundamentals."""
    return _enriched(spark, data_dir)


def previous_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous adjusted close and daily gain per bar."""
    return mk.previous_close(_enriched(spark, data_dir))


def period_anchor(spark: SparkSession, data_dir: str, start=PERIOD_START, as_of=AS_OF) -> DataFrame:
    """Gain since the period start per instrument code."""
    hist = mk.with_history_features(_enriched(spark, data_dir), rolling_days=())
    return mk.period_anchor(hist, start, as_of).select("code", "first_close", "last_close", "gain_pct")


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling close mean/deviation and volume sums for 1, 5 and 20 days."""
    return mk.rolling_features(_enriched(spark, data_dir))


def latest_snapshot(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Each instrument's newest bar if at most a month old."""
    return mk.latest_snapshot(_enriched(spark, data_dir), as_of)


def finance_stats(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """The market statistics job: computes the long statistics table, replaces
    the stored one and returns the stored rows."""
    path = store_path(spark, data_dir, "finance_stats")
    return publish(_stats(spark, data_dir, as_of), path)


def custom_finance_stats(spark: SparkSession, data_dir: str, as_of=AS_OF, stats=CUSTOM_STATS) -> DataFrame:
    """Market statistics defined by expressions: close change and year-to-date gain, or the caller's own."""
    return mk.finance_stats(_enriched(spark, data_dir), as_of, custom=stats, built_in=False)


def all_finance_stats(spark: SparkSession, data_dir: str, as_of=AS_OF, stats=CUSTOM_STATS) -> DataFrame:
    """Built-in and custom market statistics, from one pass over the price history."""
    return mk.finance_stats(_enriched(spark, data_dir), as_of, custom=stats)


def slice_prices(spark: SparkSession, data_dir: str, symbols=(), days: int = 30, to_date=AS_OF) -> DataFrame:
    """Raw bars over the last ``days`` calendar days."""
    return mk.slice_prices(Tables(spark, data_dir).bars, symbols, days, to_date)


def select_fundamentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """S&P fundamentals above 1,000 million market cap."""
    return mk.select_fundamentals(Tables(spark, data_dir).companies, index="SNP", min_cap=1000.0)


def top_bottom_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default list request: 20-day close deviation, S&P members, cap 1,000 to 1e9."""
    return mk.top_bottom_list(_stats(spark, data_dir, rolling_days=(20,)), "close_std", "20", k=5, index="SNP",
                              cap_min=1000.0, cap_max=1e9)


def daily_gain_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily-gain list request: S&P members with cap 1,000 to 10,000,000."""
    # Only the daily gain is asked for: no rolling windows are computed.
    return mk.top_bottom_list(_stats(spark, data_dir, rolling_days=()), "daily_gain", "1", k=5, index="SNP",
                              cap_min=1000.0, cap_max=10_000_000.0)


def period_gain_list(spark: SparkSession, data_dir: str, start=PERIOD_START, as_of=AS_OF) -> DataFrame:
    """Period-gain list request: gain since the period start, S&P members, cap 1,000 to 1e9."""
    hist = mk.with_history_features(_enriched(spark, data_dir), rolling_days=())
    gains = mk.period_anchor(hist, start, as_of, carry=("name", "is_snp", "market_cap"))
    rows = (gains.withColumn("stat_value", F.col("gain_pct"))
            .withColumn("stat_name", F.lit("period_gain")).withColumn("stat_rolling_days", F.lit("0")))
    screened = mk.screen(rows, index="SNP", cap_min=1000.0, cap_max=1e9)
    return mk.list_members(screened.select("symbol", "exchange", "name", "stat_value", "stat_name",
                                           "stat_rolling_days"),
                           ["stat_name", "stat_rolling_days"], 5).select(*mk.LIST_COLUMNS)


def titled_lists(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Lists for every enabled finance definition and window length, titled."""
    t = Tables(spark, data_dir)
    defs = load_definitions(t.question_defs, "finance", extra=("sentence_regarding_list",))
    per_window = defs.select("question_code", "stat_name", "stat_objects", "sentence_regarding_list",
                             "question_description",
                             F.explode(F.transform("rolling_days", lambda d: d.cast("string"))).alias("stat_rolling_days"))
    # The definition sheet is a fixed, hand-edited list: broadcasting it is bounded.
    bound = (_stats(spark, data_dir)
             .join(F.broadcast(per_window), on=["stat_name", "stat_rolling_days"], how="inner")
             .where(F.array_contains(F.col("stat_objects"), F.col("stat_object")))
             .withColumnRenamed("stat_rolling_days", "rolling_days"))
    cohort = ["question_code", "rolling_days"]
    latest = mk.on_latest_date(bound.where(F.col("stat_value").isNotNull()), cohort)
    listed = mk.list_members(latest, cohort, k)
    return listed.select(*mk.LIST_COLUMNS, "question_code", "rolling_days", _list_title().alias("list_title"))


def _list_title() -> Column:
    return F.concat(F.replace(F.col("sentence_regarding_list"), F.lit("{RollingDays}"), F.col("rolling_days")),
                    F.lit(" "), collapse_spaces("question_description"))


def sector_lists(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Market sectors ranked by the mean of their members, for every definition about sectors and window length."""
    defs = load_definitions(Tables(spark, data_dir).question_defs, "finance", extra=("sentence_regarding_list",))
    asked = defs.where(F.array_contains("stat_objects", "Sector")).select(
        "question_code", "stat_name", "sentence_regarding_list", "question_description",
        F.explode(F.transform(F.array_distinct("rolling_days"), lambda d: d.cast("string"))).alias("stat_rolling_days"))
    means = mk.sector_means(all_finance_stats(spark, data_dir), asked).withColumnRenamed("stat_rolling_days", "rolling_days")
    listed = top_bottom(means, ["question_code", "rolling_days"], "stat_value", k, ["sector"])
    return listed.select("question_code", "rolling_days", "stat_date", "sector", "stat_value", "stocks_count", "top_rank",
                         "bottom_rank", "top_bottom", "objects_count", _list_title().alias("list_title"))


def missing_bar_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trading days with no bar inside each instrument's history."""
    return mk.missing_bar_days(Tables(spark, data_dir).bars)


def return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate daily-return median and 90th percentile per sector."""
    hist = mk.with_history_features(_enriched(spark, data_dir), rolling_days=())
    return mk.return_quantiles(hist)


# Reference SQL (DuckDB, tables as views under their names) for the market jobs above.

COVERED_LISTINGS_SQL = """
SELECT code, exchange, name, type FROM symbols
WHERE type IN ('Common Stock', 'Commodity') OR (type = 'INDEX' AND code IN ('GSPC', 'DJI', 'VIX'))
"""

INSTRUMENT_UNIVERSE_SQL = COVERED_LISTINGS_SQL

# One bar per (symbol, exchange, bar_date): the first of differing copies by price columns.
ONE_BAR_PER_DAY_SQL = """
SELECT * FROM bars
QUALIFY row_number() OVER (PARTITION BY symbol, exchange, bar_date
                           ORDER BY open, high, low, close, adjusted_close, volume NULLS FIRST) = 1
"""

CLEAN_PRICES_SQL = f"""
SELECT symbol || '.' || exchange AS code, bar_date,
       NULLIF(open, 0) AS open, NULLIF(high, 0) AS high, NULLIF(low, 0) AS low, NULLIF(close, 0) AS close,
       NULLIF(adjusted_close, 0) AS adj_close, volume
FROM ({ONE_BAR_PER_DAY_SQL})
"""

ENRICH_PRICES_SQL = f"""
WITH u AS ({COVERED_LISTINGS_SQL}), b AS ({ONE_BAR_PER_DAY_SQL})
SELECT b.symbol || '.' || b.exchange AS code, b.bar_date,
       NULLIF(b.open, 0) AS open, NULLIF(b.high, 0) AS high, NULLIF(b.low, 0) AS low,
       NULLIF(b.close, 0) AS close, NULLIF(b.adjusted_close, 0) AS adj_close, b.volume,
       b.symbol, b.exchange, u.name, u.type, c.sector, c.is_dji, c.is_snp, c.market_cap_mln AS market_cap
FROM b JOIN u ON b.symbol = u.code AND b.exchange = u.exchange
LEFT JOIN companies c ON c.symbol = b.symbol AND c.exchange = b.exchange
"""

PREVIOUS_CLOSE_SQL = f"""
WITH e AS ({ENRICH_PRICES_SQL}),
p AS (SELECT code, bar_date, adj_close, LAG(adj_close) OVER (PARTITION BY code ORDER BY bar_date) AS prev_adj_close
      FROM e)
SELECT code, bar_date, adj_close, prev_adj_close,
       CASE WHEN prev_adj_close = 0 THEN NULL ELSE (adj_close / prev_adj_close - 1) * 100 END AS daily_gain_pct
FROM p
"""

ROLLING_FEATURES_SQL = f"""
WITH e AS ({ENRICH_PRICES_SQL})
""" + "\nUNION ALL\n".join(
    f"""SELECT code, bar_date, {n} AS rolling_days,
       round(avg(adj_close) OVER w, 3) AS close_avg, round(stddev_pop(adj_close) OVER w, 3) AS close_std,
       CAST(sum(volume) OVER w AS BIGINT) AS volume_sum
FROM e WINDOW w AS (PARTITION BY code ORDER BY bar_date ROWS BETWEEN {n} PRECEDING AND CURRENT ROW)"""
    for n in mk.DEFAULT_ROLLING_DAYS)

LATEST_SNAPSHOT_SQL = f"""
WITH e AS ({ENRICH_PRICES_SQL}),
l AS (SELECT *, max(bar_date) OVER (PARTITION BY code) AS last_date FROM e)
SELECT code, bar_date, open, high, low, close, adj_close, volume, symbol, sector, market_cap
FROM l WHERE bar_date = last_date AND last_date >= DATE '{AS_OF.isoformat()}' - INTERVAL 1 MONTH
"""

SELECT_FUNDAMENTALS_SQL = """
SELECT symbol, exchange, name, sector, coalesce(is_dji, false) AS is_dji,
       coalesce(market_cap_mln, 0) AS market_cap_mln, coalesce(pe_ratio, 0) AS pe_ratio,
       coalesce(week52_low, 0) AS week52_low, coalesce(week52_high, 0) AS week52_high,
       coalesce(trend_value, 0) AS trend_value
FROM companies WHERE market_cap_mln > 1000 AND is_snp
"""

SLICE_PRICES_SQL = f"""
SELECT symbol, exchange, bar_date, close, adjusted_close, volume FROM bars
WHERE bar_date BETWEEN DATE '{AS_OF.isoformat()}' - INTERVAL 29 DAY AND DATE '{AS_OF.isoformat()}'
"""

MISSING_BAR_DAYS_SQL = """
WITH cal AS (SELECT DISTINCT bar_date AS d FROM bars WHERE symbol = 'GSPC'),
spans AS (SELECT symbol, exchange, min(bar_date) AS lo, max(bar_date) AS hi FROM bars
          WHERE symbol <> 'GSPC' GROUP BY symbol, exchange)
SELECT s.symbol, s.exchange, cal.d AS missing_date
FROM spans s JOIN cal ON cal.d BETWEEN s.lo AND s.hi
WHERE NOT EXISTS (SELECT 1 FROM bars b WHERE b.symbol = s.symbol AND b.exchange = s.exchange AND b.bar_date = cal.d)
"""

CUSTOM_FINANCE_STATS_SQL = f"""
WITH e AS ({ENRICH_PRICES_SQL}),
h AS (SELECT *, max(bar_date) OVER (PARTITION BY code) AS last_date,
             lag(adj_close) OVER w AS prev, lag(adj_close, 1) OVER w AS b1, lag(adj_close, 5) OVER w AS b5,
             lag(adj_close, 20) OVER w AS b20
      FROM e WINDOW w AS (PARTITION BY code ORDER BY bar_date)),
y AS (SELECT code AS y_code, coalesce(prev, adj_close) AS anchor FROM h
      WHERE bar_date >= DATE '2026-01-01' AND adj_close IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY code ORDER BY bar_date) = 1),
l AS (SELECT * FROM h LEFT JOIN y ON y_code = code
      WHERE bar_date = last_date AND last_date >= DATE '{AS_OF.isoformat()}' - INTERVAL 1 MONTH),
s AS (SELECT *, 'close_change_pct' AS stat_name, '1' AS days, (adj_close / b1 - 1) * 100 AS v FROM l
      UNION ALL SELECT *, 'close_change_pct', '5', (adj_close / b5 - 1) * 100 FROM l
      UNION ALL SELECT *, 'close_change_pct', '20', (adj_close / b20 - 1) * 100 FROM l
      UNION ALL SELECT *, 'ytd_gain', '10', (adj_close / anchor - 1) * 100 FROM l)
SELECT 'Stock' AS stat_object, days AS stat_rolling_days, code, symbol, name, type, sector, exchange, is_dji, is_snp,
       market_cap, bar_date AS stat_date, stat_name, v AS stat_value, 1 AS dense_rank
FROM s WHERE v IS NOT NULL
"""

# Daily gains and volume sums only; deviations may differ in their last digit between engines.
SECTOR_LISTS_SQL = f"""
WITH l AS ({LATEST_SNAPSHOT_SQL}),
v AS (SELECT l.sector, l.bar_date AS stat_date, 'daily_gain' AS stat_name, '1' AS stat_rolling_days, daily_gain_pct AS stat_value
      FROM l JOIN ({PREVIOUS_CLOSE_SQL}) USING (code, bar_date)
      UNION ALL SELECT l.sector, l.bar_date, 'volume_sum', CAST(rolling_days AS VARCHAR), volume_sum
      FROM l JOIN ({ROLLING_FEATURES_SQL}) USING (code, bar_date)),
d AS (SELECT trim(question_code) AS question_code, trim(stat_name) AS stat_name, sentence_regarding_list, question_description,
             unnest(list_distinct(list_transform(string_split(rolling_days, ','), lambda t: trim(t)))) AS rolling_days
      FROM question_defs WHERE trim(domain) = 'finance' AND lower(trim(doit)) = 'y'
        AND list_contains(list_transform(string_split(stat_object, ','), lambda t: trim(t)), 'Sector')),
m AS (SELECT d.*, s.sector, s.stat_date, s.stat_value FROM d JOIN v s
      ON s.stat_name = d.stat_name AND s.stat_rolling_days = d.rolling_days AND s.sector IS NOT NULL AND s.stat_value IS NOT NULL
      QUALIFY s.stat_date = max(s.stat_date) OVER (PARTITION BY question_code, rolling_days)),
a AS (SELECT question_code, rolling_days, stat_date, sector, avg(stat_value) AS stat_value, count(*) AS stocks_count,
             trim(any_value(sentence_regarding_list)) AS sentence, trim(any_value(question_description)) AS description
      FROM m GROUP BY question_code, rolling_days, stat_date, sector),
r AS (SELECT *, rank() OVER (PARTITION BY question_code, rolling_days ORDER BY stat_value DESC) AS top_rank,
             rank() OVER (PARTITION BY question_code, rolling_days ORDER BY stat_value) AS bottom_rank,
             count(*) OVER (PARTITION BY question_code, rolling_days) AS objects_count FROM a)
SELECT question_code, rolling_days, stat_date, sector, stat_value, stocks_count, top_rank, bottom_rank,
       CASE WHEN top_rank <= 5 THEN 'TOP' ELSE 'BOTTOM' END AS top_bottom, objects_count,
       replace(coalesce(sentence, ''), '{{RollingDays}}', rolling_days) || ' '
         || regexp_replace(coalesce(description, ''), '\\s+', ' ', 'g') AS list_title
FROM r WHERE top_rank <= 5 OR bottom_rank <= 5
"""

# Engines may disagree in the last rounded digit of a deviation, so this one
# is compared with a tolerance of one unit in the third decimal.
TOLERANT_SQL = {"rolling_features": ROLLING_FEATURES_SQL}

REFERENCE_SQL = {
    "instrument_universe": INSTRUMENT_UNIVERSE_SQL,
    "clean_prices": CLEAN_PRICES_SQL,
    "enrich_prices": ENRICH_PRICES_SQL,
    "previous_close": PREVIOUS_CLOSE_SQL,
    "latest_snapshot": LATEST_SNAPSHOT_SQL,
    "select_fundamentals": SELECT_FUNDAMENTALS_SQL,
    "slice_prices": SLICE_PRICES_SQL,
    "missing_bar_days": MISSING_BAR_DAYS_SQL,
    "custom_finance_stats": CUSTOM_FINANCE_STATS_SQL,
}
