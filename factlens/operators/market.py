"""Market statistics: price cleaning, rolling features, snapshots and lists.

Every per-instrument window is partitioned by ``(symbol, exchange)`` and
ordered by ``bar_date``; the de-duplication, previous close, rolling frames
and latest-row test all share that one specification, so the whole chain
from bars to the long statistics table costs a single shuffle. Price history
per instrument is bounded by the calendar, so these partitions cannot skew.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factlens.functions.columns import pct_change
from factlens.operators.ranking import top_bottom

PRICE_COLS = ("open", "high", "low", "close", "adj_close")
DEFAULT_ROLLING_DAYS = (1, 5, 20)

# Instrument types the statistics cover, and the three indices kept besides them.
COVERED_TYPES = ("Common Stock", "Commodity")
COVERED_INDICES = ("GSPC", "DJI", "VIX")


def _by_instrument() -> Window:
    return Window.partitionBy("symbol", "exchange").orderBy("bar_date")


def _lit_date(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


# Among differing bars of one day, the one first in this order is kept.
BAR_TIE_ORDER = ("open", "high", "low", "close", "adjusted_close", "volume")


def drop_repeated_bars(bars: DataFrame) -> DataFrame:
    """One bar per (symbol, exchange, bar_date): exact copies once, and of
    differing copies the first by price columns (ascending, NULLs first), so
    the choice is the same on every run. Runs in the per-instrument window,
    so it adds no shuffle to the windows that follow."""
    ordered = Window.partitionBy("symbol", "exchange").orderBy("bar_date", *BAR_TIE_ORDER)
    prev_date = F.lag("bar_date").over(ordered)
    return (bars.withColumn("_prev_date", prev_date)
            .where(F.col("_prev_date").isNull() | (F.col("_prev_date") != F.col("bar_date")))
            .drop("_prev_date"))


def null_zero_prices(bars: DataFrame) -> DataFrame:
    """Vendor zeros stand for missing prices: open/high/low/close/adjusted close
    of 0 become NULL; volume is left as it is. Adds the instrument ``code``."""
    return bars.select(
        F.concat_ws(".", "symbol", "exchange").alias("code"),
        "symbol", "exchange", "bar_date",
        *[F.nullif(F.col(c), F.lit(0.0)).alias(c) for c in ("open", "high", "low", "close")],
        F.nullif(F.col("adjusted_close"), F.lit(0.0)).alias("adj_close"),
        "volume")


def clean_prices(bars: DataFrame) -> DataFrame:
    """Cleaned bars keyed by (code, bar_date)."""
    return (null_zero_prices(drop_repeated_bars(bars))
            .select("code", "bar_date", *PRICE_COLS, "volume"))


def instrument_universe(symbols: DataFrame) -> DataFrame:
    """Common stocks, commodities and the indices GSPC, DJI and VIX (exact match)."""
    return symbols.where(F.col("type").isin(*COVERED_TYPES)
                         | ((F.col("type") == "INDEX") & F.col("code").isin(*COVERED_INDICES)))


def enrich_prices(bars: DataFrame, symbols: DataFrame, companies: DataFrame) -> DataFrame:
    """Cleaned bars of covered instruments with listing name/type and company
    fundamentals (left join: a missing company gives NULLs)."""
    listing = instrument_universe(symbols).select(
        F.col("code").alias("symbol"), "exchange", "name", "type")
    fundamentals = companies.select(
        "symbol", "exchange", "sector", "is_dji", "is_snp",
        F.col("market_cap_mln").alias("market_cap"))
    joined = (bars.join(listing, on=["symbol", "exchange"], how="inner")
              .join(fundamentals, on=["symbol", "exchange"], how="left"))
    return drop_repeated_bars(joined).select(
        F.concat_ws(".", "symbol", "exchange").alias("code"), "bar_date",
        *[F.nullif(F.col(c), F.lit(0.0)).alias(c) for c in ("open", "high", "low", "close")],
        F.nullif(F.col("adjusted_close"), F.lit(0.0)).alias("adj_close"),
        "volume", "symbol", "exchange", "name", "type", "sector", "is_dji", "is_snp", "market_cap")


def with_history_features(enriched: DataFrame,
                          rolling_days: Sequence[int] = DEFAULT_ROLLING_DAYS) -> DataFrame:
    """Add previous close, daily gain, rolling features per N and the
    instrument's last bar date, all in one window pass.

    A frame of N days is the row and its N preceding rows (N+1 rows, shorter at
    the start). Means and population deviations ignore NULL closes, to 3 places.
    """
    w = _by_instrument()
    cols = [
        F.lag("adj_close").over(w).alias("prev_adj_close"),
        F.max("bar_date").over(Window.partitionBy("symbol", "exchange")).alias("last_date"),
    ]
    for n in rolling_days:
        frame = w.rowsBetween(-n, Window.currentRow)
        cols += [
            F.round(F.avg("adj_close").over(frame), 3).alias(f"close_avg_{n}"),
            F.round(F.stddev_pop("adj_close").over(frame), 3).alias(f"close_std_{n}"),
            F.sum("volume").over(frame).alias(f"volume_sum_{n}"),
        ]
    out = enriched.select("*", *cols)
    return out.withColumn("daily_gain_pct", pct_change(F.col("adj_close"), F.col("prev_adj_close")))


def previous_close(enriched: DataFrame) -> DataFrame:
    """Previous trading row's adjusted close (NULLs not skipped) and daily gain %."""
    w = _by_instrument()
    return (enriched.withColumn("prev_adj_close", F.lag("adj_close").over(w))
            .select("code", "bar_date", "adj_close", "prev_adj_close",
                    pct_change(F.col("adj_close"), F.col("prev_adj_close")).alias("daily_gain_pct")))


def rolling_features(enriched: DataFrame, rolling_days: Sequence[int] = DEFAULT_ROLLING_DAYS) -> DataFrame:
    """Long table of rolling features: one row per (code, bar_date, rolling_days)."""
    wide = with_history_features(enriched, rolling_days)
    entries = F.array(*[
        F.struct(F.lit(n).alias("rolling_days"), F.col(f"close_avg_{n}").alias("close_avg"),
                 F.col(f"close_std_{n}").alias("close_std"), F.col(f"volume_sum_{n}").alias("volume_sum"))
        for n in rolling_days])
    return wide.select("code", "bar_date", F.inline(entries))


def latest_snapshot(enriched: DataFrame, as_of) -> DataFrame:
    """Each instrument's newest bar, kept only if at most one calendar month old."""
    last = F.max("bar_date").over(Window.partitionBy("symbol", "exchange"))
    cutoff = F.add_months(_lit_date(as_of), -1)
    return (enriched.withColumn("_last", last)
            .where((F.col("bar_date") == F.col("_last")) & (F.col("_last") >= cutoff))
            .select("code", "bar_date", *PRICE_COLS, "volume", "symbol", "sector", "market_cap"))


FINANCE_STATS_COLUMNS = (
    "stat_object", "stat_rolling_days", "code", "symbol", "name", "type", "sector", "exchange",
    "is_dji", "is_snp", "market_cap", "stat_date", "stat_name", "stat_value", "dense_rank")


@dataclass(frozen=True)
class MarketStat:
    """A market statistic defined by the caller, in SQL text.

    ``history`` and then ``derived`` name calculated columns over an
    instrument's whole price history; derived ones may use those of
    ``history``. ``value`` and ``condition`` see only the instrument's latest
    row. Each text may hold ``{days}`` (the window length) and ``{by_date}``
    (the window over the instrument's rows in date order). Statistics that
    share a column name must define it alike.
    """
    name: str
    rolling_days: tuple[int, ...]
    value: str
    condition: str = "true"
    history: Mapping[str, str] = field(default_factory=dict)
    derived: Mapping[str, str] = field(default_factory=dict)


BY_DATE = "PARTITION BY symbol, exchange ORDER BY bar_date"


def close_change_pct(rolling_days: Sequence[int] = DEFAULT_ROLLING_DAYS) -> MarketStat:
    """Change of the adjusted close against the one N rows earlier, in percent."""
    return MarketStat(
        "close_change_pct", tuple(rolling_days), "(try_divide(adj_close, close_before_{days}) - 1) * 100",
        history={"close_before_{days}": "lag(adj_close, {days}) OVER ({by_date})"})


def ytd_gain(year_start: dt.date, window: int = 10) -> MarketStat:
    """Gain since the close before the year's first priced row, or since that
    row when none came before. ``window`` only labels the rows."""
    return MarketStat(
        "ytd_gain", (window,), "(try_divide(adj_close, year_anchor) - 1) * 100",
        history={"year_price": f"CASE WHEN bar_date >= DATE'{year_start.isoformat()}' AND adj_close IS NOT NULL "
                               "THEN coalesce(prev_adj_close, adj_close) END"},
        derived={"year_anchor": "first_value(year_price, true) OVER ({by_date} "
                                "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"})


def _calculated(stats: Sequence[MarketStat], stage: str) -> dict[str, str]:
    """The calculated columns of one stage: name -> SQL, each once."""
    columns: dict[str, str] = {}
    for stat in stats:
        for days in stat.rolling_days:
            for name, text in getattr(stat, stage).items():
                name, text = (t.format(days=days, by_date=BY_DATE) for t in (name, text))
                if columns.setdefault(name, text) != text:
                    raise ValueError(f"calculated column {name} has two definitions")
    return columns


def finance_stats(enriched: DataFrame, as_of, rolling_days: Sequence[int] = DEFAULT_ROLLING_DAYS,
                  custom: Sequence[MarketStat] = (), built_in: bool = True) -> DataFrame:
    """Latest value per instrument, statistic and window length, in long form.

    Statistics: ``close_avg``, ``close_std`` and ``volume_sum`` per window
    length, ``daily_gain`` (window 1), and the caller's ``custom`` ones
    (alone with ``built_in`` off). Taken on the latest-snapshot row; NULL
    values give no row. ``dense_rank`` is 1 for every row: consumers rank
    within their own cohorts.
    """
    wide = with_history_features(enriched, rolling_days if built_in else ())
    for stage in ("history", "derived"):
        wide = wide.select("*", *[F.expr(text).alias(name) for name, text in _calculated(custom, stage).items()])
    cutoff = F.add_months(_lit_date(as_of), -1)
    latest = wide.where((F.col("bar_date") == F.col("last_date")) & (F.col("last_date") >= cutoff))

    def entry(name: str, days: int, value: Column) -> Column:
        return F.struct(F.lit(name).alias("stat_name"), F.lit(str(days)).alias("stat_rolling_days"),
                        value.cast("double").alias("stat_value"))

    entries = []
    if built_in:
        entries = [entry(stat, n, F.col(f"{stat}_{n}")) for n in rolling_days
                   for stat in ("close_avg", "close_std", "volume_sum")]
        entries.append(entry("daily_gain", 1, F.col("daily_gain_pct")))
    for stat in custom:
        for n in stat.rolling_days:
            value, condition = (t.format(days=n, by_date=BY_DATE) for t in (stat.value, stat.condition))
            entries.append(entry(stat.name, n, F.when(F.expr(condition), F.expr(value))))
    long = latest.select("code", "symbol", "name", "type", "sector", "exchange", "is_dji", "is_snp",
                         "market_cap", F.col("bar_date").alias("stat_date"), F.inline(F.array(*entries)))
    return (long.where(F.col("stat_value").isNotNull())
            .withColumn("stat_object", F.lit("Stock"))
            .withColumn("dense_rank", F.lit(1))
            .select(*FINANCE_STATS_COLUMNS))


def period_anchor(history: DataFrame, start, as_of, carry: Sequence[str] = ()) -> DataFrame:
    """Gain since a period began.

    ``history`` holds ``prev_adj_close`` per bar (see ``with_history_features``).
    ``first_close`` is the previous close of the first priced bar on or after
    ``start``; ``last_close`` the last priced close up to ``as_of``. One row per
    instrument with a bar in the period. ``carry`` names per-instrument columns
    to keep (constant within an instrument).
    """
    start_c, as_of_c = _lit_date(start), _lit_date(as_of)
    in_period = (F.col("bar_date") >= start_c) & (F.col("bar_date") <= as_of_c)
    priced = F.col("adj_close").isNotNull()
    first_cond = (F.col("bar_date") >= start_c) & priced
    last_cond = (F.col("bar_date") <= as_of_c) & priced
    agg = history.groupBy("symbol", "exchange", "code").agg(
        F.max(in_period.cast("int")).alias("_has"),
        F.min_by(F.struct(F.col("prev_adj_close").alias("v")),
                 F.when(first_cond, F.col("bar_date"))).alias("_first"),
        F.max_by(F.col("adj_close"), F.when(last_cond, F.col("bar_date"))).alias("last_close"),
        *[F.first(c).alias(c) for c in carry])
    out = (agg.where(F.col("_has") == 1)
           .withColumn("first_close", F.col("_first.v"))
           .withColumn("gain_pct", pct_change(F.col("last_close"), F.col("first_close"))))
    return out.select("symbol", "exchange", "code", "first_close", "last_close", "gain_pct", *carry)


def screen(stats: DataFrame, *, stat_name: str | None = None, rolling_days: str | None = None,
           sector: str | None = None, index: str | None = "SNP", cap_min: float | None = 1000.0,
           cap_max: float | None = 1e9) -> DataFrame:
    """Instrument screen of a list request: statistic, window, optional sector,
    index (``SNP``, ``DJI``, ``BOTH`` for either, None for no index test) and an
    inclusive market-cap band."""
    cond = F.lit(True)
    if stat_name is not None:
        cond = cond & (F.col("stat_name") == stat_name)
    if rolling_days is not None:
        cond = cond & (F.col("stat_rolling_days") == str(rolling_days))
    if sector is not None:
        cond = cond & (F.col("sector") == sector)
    if index == "SNP":
        cond = cond & F.coalesce(F.col("is_snp"), F.lit(False))
    elif index == "DJI":
        cond = cond & F.coalesce(F.col("is_dji"), F.lit(False))
    elif index == "BOTH":
        cond = cond & (F.coalesce(F.col("is_snp"), F.lit(False)) | F.coalesce(F.col("is_dji"), F.lit(False)))
    if cap_min is not None:
        cond = cond & (F.col("market_cap") >= F.lit(float(cap_min)))
    if cap_max is not None:
        cond = cond & (F.col("market_cap") <= F.lit(float(cap_max)))
    return stats.where(cond)


MAX_LIST_SIZE = 10
LIST_COLUMNS = ("symbol", "exchange", "name", "stat_value", "top_rank", "bottom_rank", "top_bottom",
                "objects_count")


def on_latest_date(rows: DataFrame, cohort: Sequence[str], date_col: str = "stat_date") -> DataFrame:
    """Keep each cohort's rows of its greatest date (aggregate + join, no
    cohort-wide sort)."""
    latest = rows.groupBy(*cohort).agg(F.max(date_col).alias("_latest"))
    return (rows.join(latest, on=list(cohort), how="inner")
            .where(F.col(date_col) == F.col("_latest")).drop("_latest"))


def list_members(rows: DataFrame, cohort: Sequence[str], k: int = 5) -> DataFrame:
    """Top/bottom k of screened statistic rows, ties included."""
    return top_bottom(rows, cohort=cohort, value="stat_value", k=k, keys=["symbol", "exchange"])


def sector_means(stats: DataFrame, asked: DataFrame) -> DataFrame:
    """Mean of each statistic and window in ``asked`` over every sector's members, on the latest date among them.

    ``asked`` has stat_name and stat_rolling_days, a question_code that tells its rows apart
    with the window, and columns to keep. It comes from the definition sheet, so it is small.
    """
    question = ["question_code", "stat_rolling_days"]
    members = stats.where(F.col("sector").isNotNull()).select("stat_name", "stat_rolling_days", "sector", "stat_date", "stat_value") \
        .join(F.broadcast(asked), ["stat_name", "stat_rolling_days"])
    # Sums per date come first, so that the latest date is found among few rows.
    by_date = members.groupBy(*asked.columns, "sector", "stat_date").agg(F.avg("stat_value").alias("stat_value"),
                                                                        F.count(F.lit(1)).alias("stocks_count"))
    return (by_date.withColumn("_latest", F.max("stat_date").over(Window.partitionBy(*question)))
            .where(F.col("stat_date") == F.col("_latest")).drop("_latest"))


def top_bottom_lists(stats: DataFrame, *, stat_name: str | None = None, rolling_days: str | None = None, k: int = 5,
                     sector: str | None = None, index: str | None = "SNP", cap_min: float | None = 1000.0,
                     cap_max: float | None = 1e9) -> DataFrame:
    """One list per statistic and window asked for (all by default), of ten
    members an end at most: screen, keep the list's latest date, rank both ends."""
    screened = screen(stats, stat_name=stat_name, rolling_days=rolling_days, sector=sector,
                      index=index, cap_min=cap_min, cap_max=cap_max)
    cohort = ["stat_name", "stat_rolling_days"]
    latest = on_latest_date(screened.where(F.col("stat_value").isNotNull()), cohort)
    return list_members(latest, cohort, max(1, min(int(k), MAX_LIST_SIZE)))


def top_bottom_list(stats: DataFrame, stat_name: str, rolling_days: str, **request) -> DataFrame:
    """The list of one statistic and window; ``request`` as in ``top_bottom_lists``."""
    return top_bottom_lists(stats, stat_name=stat_name, rolling_days=rolling_days, **request).select(*LIST_COLUMNS)


def slice_prices(bars: DataFrame, symbols: Sequence[str] = (), days: int = 30, to_date=None) -> DataFrame:
    """Raw bars of the chosen symbols (empty: all) over the last ``days``
    calendar days up to ``to_date``, inclusive; repeats kept."""
    end = _lit_date(to_date)
    start = F.date_sub(end, days - 1)
    cond = F.col("bar_date").between(start, end)
    if symbols:
        cond = cond & F.col("symbol").isin(*symbols)
    return bars.where(cond).select("symbol", "exchange", "bar_date", "close", "adjusted_close", "volume")


FUNDAMENTAL_NUMBERS = ("market_cap_mln", "pe_ratio", "week52_low", "week52_high", "trend_value")


def select_fundamentals(companies: DataFrame, *, stocks: Sequence[str] | None = None, index: str | None = "SNP",
                        exchange: str | None = None, min_cap: float = 1000.0) -> DataFrame:
    """Fundamentals of one universe above a market cap, missing numbers as 0.

    Only the first given selector applies: a stock list (an empty list selects
    nothing), then an index (``DJI``/``SNP``), then an exchange, else all.
    """
    if stocks is not None:
        cond = F.col("symbol").isin(*stocks) if stocks else F.lit(False)
    elif index == "DJI":
        cond = F.col("is_dji")
    elif index == "SNP":
        cond = F.col("is_snp")
    elif exchange is not None:
        cond = F.col("exchange") == exchange
    else:
        cond = F.lit(True)
    cond = F.coalesce(cond, F.lit(False)) & (F.col("market_cap_mln") > F.lit(float(min_cap)))
    return (companies.where(cond)
            .select("symbol", "exchange", "name", "sector",
                    F.coalesce(F.col("is_dji"), F.lit(False)).alias("is_dji"),
                    *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in FUNDAMENTAL_NUMBERS]))


def missing_bar_days(bars: DataFrame, calendar_symbol: str = "GSPC") -> DataFrame:
    """Trading days of the reference calendar inside each instrument's first..last
    bar that have no bar.

    The calendar (distinct dates of the calendar symbol) has at most one row per
    calendar day, a bound that does not grow with the number of instruments,
    so it is broadcast; instrument spans are expanded day by day, kept where
    the calendar trades, and anti-joined to the bars.
    """
    calendar = (bars.where(F.col("symbol") == calendar_symbol)
                .select(F.col("bar_date").alias("missing_date")).distinct())
    others = bars.where(F.col("symbol") != calendar_symbol)
    spans = others.groupBy("symbol", "exchange").agg(F.min("bar_date").alias("_lo"),
                                                      F.max("bar_date").alias("_hi"))
    days = spans.select("symbol", "exchange",
                        F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 DAY"))).alias("missing_date"))
    trading = days.join(F.broadcast(calendar), on="missing_date", how="left_semi")
    present = others.select("symbol", "exchange", F.col("bar_date").alias("missing_date"))
    return trading.join(present, on=["symbol", "exchange", "missing_date"], how="left_anti") \
        .select("symbol", "exchange", "missing_date")


def return_quantiles(history: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of daily returns per sector.

    ``percentile_approx`` merges partial sketches, so even a sector holding most
    rows aggregates map-side; rank error is within n/accuracy. ``n`` is exact.
    """
    rows = history.where(F.col("daily_gain_pct").isNotNull()) \
        .withColumn("sector", F.coalesce(F.col("sector"), F.lit("N/A")))
    q = F.percentile_approx("daily_gain_pct", [0.5, 0.9], accuracy)
    return (rows.groupBy("sector").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("sector", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))

