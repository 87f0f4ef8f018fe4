"""Quotes as regular series: gaps filled from the past, and yearly risk figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.columns import calendar_year


def daily_series(quotes: DataFrame) -> DataFrame:
    """Per ticker, a close for every market day from its first quote to its last.

    Market days are the dates on which any ticker has a quote.  A day without a close carries the ticker's last
    known one forward, and ``quoted_on`` tells its date; both are null before the first known close.
    """
    known = quotes.select(F.col("Ticker").alias("ticker"), F.col("Date").alias("date"), F.col("Close").alias("close")).distinct()
    spans = known.groupBy("ticker").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    days = spans.select("ticker", F.explode(F.sequence("first", "last")).alias("date"))
    days = days.join(known.select("date").distinct(), "date", "left_semi").join(known, ["ticker", "date"], "left")
    so_far = Window.partitionBy("ticker").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    quoted = F.when(F.col("close").isNotNull(), F.col("date"))
    return days.select(
        "ticker", "date", F.last("close", ignorenulls=True).over(so_far).alias("close"),
        F.last(quoted, ignorenulls=True).over(so_far).alias("quoted_on"),
    )


def risk_report(quotes: DataFrame) -> DataFrame:
    """Per ticker and year: days, volatility of daily returns, worst fall from a high, and beta to the market.

    A return compares the adjusted close with the ticker's previous quote, also across a year's end.  The market's
    return of a date is the mean over all tickers.  Dividing by 0 gives null, and null returns are left out.
    """
    rows = quotes.select(
        F.col("Ticker").alias("ticker"), F.col("Date").alias("date"), F.col("Adj_Close").alias("price"),
        calendar_year("Date").alias("year"),
    ).distinct()
    order = Window.partitionBy("ticker").orderBy("date")
    high = F.max("price").over(Window.partitionBy("ticker", "year").orderBy("date"))
    moves = rows.select(
        "ticker", "year", "date", (F.try_divide("price", F.lag("price").over(order)) - 1).alias("gain"),
        (F.try_divide("price", high) - 1).alias("fall"),
    )
    market = moves.groupBy("date").agg(F.avg("gain").alias("market"))
    market_gain = F.when(F.col("gain").isNotNull(), F.col("market"))
    return moves.join(market, "date").groupBy("ticker", "year").agg(
        F.count("*").alias("days"), F.stddev_samp("gain").alias("volatility"), F.min("fall").alias("max_drawdown"),
        F.try_divide(F.covar_samp("gain", "market"), F.var_samp(market_gain)).alias("beta"),
    )


def crossover_backtest(quotes: DataFrame, short: int = 50, long: int = 200) -> DataFrame:
    """Per ticker, what holding it only after days with a ``short`` mean above the ``long`` mean would have returned.

    Means are of the adjusted close over the ticker's own days, gaps not filled.  Means closer than a billionth are
    equal.  The test starts on the day after the first ``long`` days and is set against always holding from there.
    """
    rows = quotes.select(F.col("Ticker").alias("ticker"), F.col("Date").alias("date"), F.col("Adj_Close").alias("price")).distinct()
    order = Window.partitionBy("ticker").orderBy("date")
    quick, slow = (F.avg("price").over(order.rowsBetween(1 - n, Window.currentRow)) for n in (short, long))
    days = rows.select(
        "ticker", "date", F.row_number().over(order).alias("day"), (quick - slow > F.abs(slow) * 1e-9).alias("signal"),
        F.coalesce(F.try_divide("price", F.lag("price").over(order)), F.lit(1.0)).alias("growth"),
    )
    held = F.coalesce(F.lag("signal").over(order), F.lit(False)) & (F.col("day") > long)
    tested = days.withColumn("held", held).withColumn("enters", F.col("held") & ~F.lag("held", 1, False).over(order))
    product = F.product(F.when(F.col("held"), F.col("growth")))
    return tested.where(F.col("day") > long).groupBy("ticker").agg(
        F.count("*").alias("days"), F.count_if("held").alias("held_days"), F.count_if("enters").alias("entries"),
        (F.coalesce(product, F.lit(1.0)) - 1).alias("rule_return"), (F.product("growth") - 1).alias("hold_return"),
    )
