"""Price report jobs over a folder of tables holding ``daily_quotes``.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame.  The ``*_SQL`` constants state the
same results in plain SQL over the tables as views, for checking the jobs against another engine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import prices, series
from tessera.sources.tables import read_table


def _quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "daily_quotes")


def month_close_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker and month: close mean and max, with deltas to neighbouring months within the
    decade (a missing neighbour counts as 0)."""
    return prices.month_close_diff(_quotes(spark, tables_dir))


MONTH_CLOSE_DIFF_SQL = """
WITH m AS (
  SELECT Ticker AS ticker, strftime(Date, '%Y-%m') AS month,
         avg(Close) AS close_avg, max(Close) AS max_close
  FROM daily_quotes GROUP BY 1, 2)
SELECT ticker, month, close_avg, max_close,
       close_avg - lag(close_avg, 1, 0) OVER w AS prev_avg_diff,
       close_avg - lead(close_avg, 1, 0) OVER w AS post_avg_diff,
       max_close - lag(max_close, 1, 0) OVER w AS prev_max_diff,
       max_close - lead(max_close, 1, 0) OVER w AS post_max_diff
FROM m WINDOW w AS (PARTITION BY ticker, substr(month, 1, 3) ORDER BY month)
"""


def ticker_month_close_diff_no_reset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly close report over each ticker's whole history, missing neighbours null."""
    return prices.month_close_diff(_quotes(spark, tables_dir), reset=None, missing_neighbour=None)


TICKER_MONTH_CLOSE_DIFF_NO_RESET_SQL = """
WITH m AS (
  SELECT Ticker AS ticker, strftime(Date, '%Y-%m') AS month,
         avg(Close) AS close_avg, max(Close) AS max_close
  FROM daily_quotes GROUP BY 1, 2)
SELECT ticker, month, close_avg, max_close,
       close_avg - lag(close_avg) OVER w AS prev_avg_diff,
       close_avg - lead(close_avg) OVER w AS post_avg_diff,
       max_close - lag(max_close) OVER w AS prev_max_diff,
       max_close - lead(max_close) OVER w AS post_max_diff
FROM m WINDOW w AS (PARTITION BY ticker ORDER BY month)
"""


def monthly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker and month: close mean and max."""
    return prices.monthly_summary(_quotes(spark, tables_dir))


MONTHLY_SUMMARY_SQL = """
SELECT Ticker AS ticker, strftime(Date, '%Y-%m') AS month, avg(Close) AS close_avg, max(Close) AS max_close
FROM daily_quotes GROUP BY 1, 2
"""


def yearly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker and year: highest and mean close and daily change, after camel-casing the
    raw column names (``Adj_Close`` becomes ``adjClose``)."""
    quotes = prices.with_daily_change(prices.camel_case_columns(_quotes(spark, tables_dir)))
    return prices.yearly_summary(quotes)


YEARLY_SUMMARY_SQL = """
SELECT Ticker AS ticker, CAST(year(Date) AS INTEGER) AS year,
       max(Close) AS max_close, avg(Close) AS avg_close,
       max(Close - Open) AS max_diff, avg(Close - Open) AS avg_diff
FROM daily_quotes GROUP BY 1, 2
"""


def yearly_summary_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The yearly summary with each row also written as one comma-joined text line."""
    summary = yearly_summary(spark, tables_dir)
    cols = ["ticker", "year", "max_close", "avg_close", "max_diff", "avg_diff"]
    return summary.select(*cols, prices.text_lines(summary, cols).alias("line"))


def rising_days(spark: SparkSession, tables_dir: str, factor: float = 1.15) -> DataFrame:
    """Days on which a ticker closed more than ``factor`` times its open."""
    return prices.rising_days(_quotes(spark, tables_dir), factor)


RISING_DAYS_SQL = """
SELECT Ticker AS ticker, Date AS date, Open AS open, Close AS close, Close - Open AS diff
FROM daily_quotes WHERE Close > Open * 1.15
"""


def falling_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a ticker closed below its open."""
    return prices.falling_days(_quotes(spark, tables_dir))


FALLING_DAYS_SQL = """
SELECT Ticker AS ticker, Date AS date, Open AS open, Close AS close, Close - Open AS diff
FROM daily_quotes WHERE Close - Open < 0
"""


def best_day_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker and year, the whole row of the highest close (earliest date on ties)."""
    return prices.best_day_per_year(_quotes(spark, tables_dir))


BEST_DAY_PER_YEAR_SQL = """
SELECT Ticker, Date, Open, High, Low, Close, Adj_Close, Volume FROM (
  SELECT *, row_number() OVER (PARTITION BY Ticker, year(Date) ORDER BY Close DESC, Date ASC) AS rn
  FROM daily_quotes WHERE Close IS NOT NULL) t
WHERE rn = 1
"""


def monthly_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every quote with the rank of its close in its ticker's month, lowest first."""
    return prices.monthly_rank(_quotes(spark, tables_dir))


MONTHLY_RANK_SQL = """
SELECT Ticker AS ticker, Date AS date, Close AS close,
       CAST(rank() OVER (PARTITION BY Ticker, strftime(Date, '%Y-%m') ORDER BY Close ASC NULLS FIRST) AS INTEGER) AS rank
FROM daily_quotes
"""


def monthly_deviation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every quote with its month's mean close, deviation from it and distance to the max."""
    return prices.monthly_deviation(_quotes(spark, tables_dir))


MONTHLY_DEVIATION_SQL = """
SELECT Ticker AS ticker, Date AS date, Close AS close,
       avg(Close) OVER w AS close_monthly_avg,
       Close - avg(Close) OVER w AS deviation,
       Close - max(Close) OVER w AS diff_max
FROM daily_quotes WINDOW w AS (PARTITION BY Ticker, strftime(Date, '%Y-%m'))
"""


def yearly_rise_fall_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker and year: distinct trading rows, rising and falling days, falling share."""
    return prices.yearly_rise_fall_counts(_quotes(spark, tables_dir))


YEARLY_RISE_FALL_COUNTS_SQL = """
SELECT Ticker AS ticker, CAST(year(Date) AS INTEGER) AS year, count(*) AS days,
       count(*) FILTER (WHERE Close > Open * 1.15) AS rising,
       count(*) FILTER (WHERE Close < Open) AS falling,
       count(*) FILTER (WHERE Close < Open) / count(*) AS share_falling
FROM (SELECT DISTINCT * FROM daily_quotes) q GROUP BY 1, 2
"""


def quote_feed_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct quote row: copies, broken rules and clean/quarantined status."""
    audit = prices.quote_audit(_quotes(spark, tables_dir))
    return audit.select("ticker", "date", "copies", "reasons", "status")


QUOTE_FEED_AUDIT_SQL = """
WITH d AS (
  SELECT Ticker, Date, Open, High, Low, Close, Adj_Close, Volume, count(*) AS copies
  FROM daily_quotes GROUP BY ALL),
r AS (
  SELECT *, list_sort(list_filter([
      CASE WHEN Open IS NULL THEN 'null_open' END,
      CASE WHEN Close IS NULL THEN 'null_close' END,
      CASE WHEN coalesce(Open <= 0 OR High <= 0 OR Low <= 0 OR Close <= 0 OR Adj_Close <= 0, false)
           THEN 'non_positive' END,
      CASE WHEN coalesce(High < Open OR High < Close, false) THEN 'high_below' END,
      CASE WHEN coalesce(Low > Open OR Low > Close, false) THEN 'low_above' END], lambda x: x IS NOT NULL)) AS reasons
  FROM d)
SELECT Ticker AS ticker, Date AS date, copies, reasons,
       CASE WHEN len(reasons) = 0 THEN 'clean' ELSE 'quarantined' END AS status
FROM r
"""


def approx_monthly_close_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker and year: exact close count, approximate median and 90th percentile."""
    return prices.close_quantiles_by_year(_quotes(spark, tables_dir))


def quote_volume_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker and weekday: days with a volume, mean and exact 90th percentile of volume."""
    return prices.volume_profile(_quotes(spark, tables_dir))


QUOTE_VOLUME_PROFILE_SQL = """
WITH d AS (SELECT DISTINCT * FROM daily_quotes),
r AS (SELECT Ticker AS ticker, CAST(isodow(Date) AS INTEGER) AS weekday, Volume,
             row_number() OVER (PARTITION BY Ticker, isodow(Date) ORDER BY Volume NULLS LAST) AS n,
             count(Volume) OVER (PARTITION BY Ticker, isodow(Date)) AS days FROM d)
SELECT ticker, weekday, count(Volume) AS days, avg(Volume) AS avg_volume,
       max(Volume) FILTER (WHERE n = (9 * days + 9) // 10) AS p90_volume
FROM r GROUP BY 1, 2
"""


def price_gaps(spark: SparkSession, tables_dir: str, threshold: float = 0.10) -> DataFrame:
    """Days whose open is more than ``threshold`` away from the previous trading day's close."""
    return prices.price_gaps(_quotes(spark, tables_dir), threshold)


PRICE_GAPS_SQL = """
WITH d AS (SELECT DISTINCT * FROM daily_quotes),
p AS (SELECT Ticker AS ticker, Date AS date, lag(Close) OVER (PARTITION BY Ticker ORDER BY Date) AS prev_close,
             Open AS open FROM d),
g AS (SELECT *, CASE WHEN prev_close <> 0 THEN open / prev_close - 1.0 END AS gap FROM p)
SELECT ticker, date, prev_close, open, gap FROM g WHERE abs(gap) > 0.10
"""


def quote_daily_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker, the last known close on every market day from its first quote to its last."""
    return series.daily_series(_quotes(spark, tables_dir))


QUOTE_DAILY_SERIES_SQL = """
WITH q AS (SELECT DISTINCT Ticker AS ticker, Date AS date, Close AS close FROM daily_quotes),
s AS (SELECT ticker, min(date) AS first, max(date) AS last FROM q GROUP BY 1),
d AS (SELECT s.ticker, m.date FROM s JOIN (SELECT DISTINCT date FROM q) m ON m.date BETWEEN s.first AND s.last)
SELECT d.ticker, d.date, last_value(q.close IGNORE NULLS) OVER w AS close,
       last_value(CASE WHEN q.close IS NOT NULL THEN d.date END IGNORE NULLS) OVER w AS quoted_on
FROM d LEFT JOIN q ON q.ticker = d.ticker AND q.date = d.date
WINDOW w AS (PARTITION BY d.ticker ORDER BY d.date)
"""


def ticker_risk_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker and year: volatility of daily returns, worst fall from a high, and beta to the market."""
    return series.risk_report(_quotes(spark, tables_dir))


TICKER_RISK_REPORT_SQL = """
WITH q AS (SELECT DISTINCT Ticker AS ticker, Date AS date, Adj_Close AS price, year(Date) AS year FROM daily_quotes),
r AS (SELECT ticker, year, date, price / nullif(lag(price) OVER (PARTITION BY ticker ORDER BY date), 0) - 1 AS gain,
             price / nullif(max(price) OVER (PARTITION BY ticker, year ORDER BY date), 0) - 1 AS fall FROM q),
m AS (SELECT date, avg(gain) AS market FROM r GROUP BY 1)
SELECT ticker, CAST(year AS INTEGER) AS year, count(*) AS days, stddev_samp(gain) AS volatility, min(fall) AS max_drawdown,
       covar_samp(gain, market) / nullif(var_samp(market) FILTER (WHERE gain IS NOT NULL), 0) AS beta
FROM r JOIN m USING (date) GROUP BY ticker, year
"""


def crossover_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker, holding it while its 50-day mean is above its 200-day mean, against always holding it."""
    return series.crossover_backtest(_quotes(spark, tables_dir))


CROSSOVER_BACKTEST_SQL = """
WITH q AS (SELECT DISTINCT Ticker AS ticker, Date AS date, Adj_Close AS price FROM daily_quotes),
d AS (SELECT ticker, date, row_number() OVER w AS day, coalesce(price / nullif(lag(price) OVER w, 0), 1) AS growth,
             avg(price) OVER (PARTITION BY ticker ORDER BY date ROWS 49 PRECEDING) AS quick,
             avg(price) OVER (PARTITION BY ticker ORDER BY date ROWS 199 PRECEDING) AS slow
      FROM q WINDOW w AS (PARTITION BY ticker ORDER BY date)),
h AS (SELECT *, day > 200 AND lag(quick - slow > abs(slow) * 1e-9) OVER w AS held
      FROM d WINDOW w AS (PARTITION BY ticker ORDER BY date)),
e AS (SELECT *, held AND NOT coalesce(lag(held) OVER (PARTITION BY ticker ORDER BY date), false) AS enters FROM h)
SELECT ticker, count(*) AS days, count(*) FILTER (WHERE held) AS held_days, count(*) FILTER (WHERE enters) AS entries,
       coalesce(product(growth) FILTER (WHERE held), 1) - 1 AS rule_return, product(growth) - 1 AS hold_return
FROM e WHERE day > 200 GROUP BY ticker
"""
