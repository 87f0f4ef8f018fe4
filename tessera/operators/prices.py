"""Daily share-price analytics.

Inputs are daily quote tables with a date, open and close per row, and optional series keys
(for example a ticker).  Column names resolve case-insensitively, so a raw export with
``Date``/``Open``/``Close`` headers works as delivered.  Every grouping and window is keyed by the
series keys first, so work spreads over the cluster by instrument and period.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.columns import calendar_year, camel_case_names, decade_text, month_text

Keys = Sequence[str]


def camel_case_columns(df: DataFrame) -> DataFrame:
    """Rename every column with :func:`tessera.functions.columns.camel_case_name`, by position so
    names holding dots work."""
    return df.toDF(*camel_case_names(df.columns))


def _keys(series: Keys) -> list[Column]:
    return [F.col(k) for k in series]


def _named_keys(series: Keys, names: Keys | None) -> list[Column]:
    names = names or [k.lower() for k in series]
    return [F.col(k).alias(n) for k, n in zip(series, names)]


def with_daily_change(df: DataFrame, open_col: str = "open", close_col: str = "close") -> DataFrame:
    """Add ``diff = close - open`` (null when either is null)."""
    return df.withColumn("diff", F.col(close_col) - F.col(open_col))


def quote_rows(df: DataFrame, series: Keys = ("Ticker",), date_col: str = "Date",
               open_col: str = "Open", close_col: str = "Close") -> DataFrame:
    """Project a raw quote table to ``ticker, date, open, close, diff``."""
    return df.select(
        *_named_keys(series, None),
        F.col(date_col).alias("date"),
        F.col(open_col).alias("open"),
        F.col(close_col).alias("close"),
        (F.col(close_col) - F.col(open_col)).alias("diff"),
    )


def rising_days(df: DataFrame, factor: float = 1.15, series: Keys = ("Ticker",), date_col: str = "Date",
                open_col: str = "Open", close_col: str = "Close") -> DataFrame:
    """Rows where the close is more than ``factor`` times the open; nulls never pass."""
    rows = df.where(F.col(close_col) > F.col(open_col) * F.lit(float(factor)))
    return quote_rows(rows, series, date_col, open_col, close_col)


def falling_days(df: DataFrame, series: Keys = ("Ticker",), date_col: str = "Date",
                 open_col: str = "Open", close_col: str = "Close") -> DataFrame:
    """Rows where the close is below the open (``diff < 0``); nulls never pass."""
    rows = df.where(F.col(close_col) < F.col(open_col))
    return quote_rows(rows, series, date_col, open_col, close_col)


def yearly_summary(df: DataFrame, series: Keys = ("ticker",), date_col: str = "date",
                   close_col: str = "close", diff_col: str = "diff") -> DataFrame:
    """Per series and calendar year: highest and mean close and daily change, nulls ignored."""
    return (
        df.groupBy(*_named_keys(series, None), calendar_year(date_col).alias("year"))
        .agg(
            F.max(close_col).alias("max_close"),
            F.avg(close_col).alias("avg_close"),
            F.max(diff_col).alias("max_diff"),
            F.avg(diff_col).alias("avg_diff"),
        )
    )


def monthly_summary(df: DataFrame, series: Keys = ("Ticker",), date_col: str = "Date",
                    close_col: str = "Close", series_names: Keys | None = None,
                    with_count: bool = False) -> DataFrame:
    """Per series and ``yyyy-MM`` month with at least one row: mean and max close (nulls
    ignored; null when every close is null).  Partial aggregation runs before the shuffle."""
    aggs = [F.avg(close_col).alias("close_avg"), F.max(close_col).alias("max_close")]
    if with_count:
        aggs.insert(0, F.count(F.lit(1)).alias("rows"))
    return df.groupBy(*_named_keys(series, series_names), month_text(date_col).alias("month")).agg(*aggs)


def month_close_diff(df: DataFrame, series: Keys = ("Ticker",), date_col: str = "Date",
                     close_col: str = "Close", reset: str | None = "decade",
                     missing_neighbour: float | None = 0.0, series_names: Keys | None = None) -> DataFrame:
    """Monthly close mean and max with deltas to the neighbouring month rows.

    ``prev_*_diff`` is this month's value minus the previous month row's, ``post_*_diff`` minus
    the next one's.  Months without rows are skipped, not filled.  ``reset`` chooses where the
    sequence restarts within a series: ``"decade"`` (the first three characters of the month, so
    1999-12 and 2000-01 are apart), ``"year"``, or ``None`` for the whole history.  A missing
    neighbour counts as ``missing_neighbour`` (0 by default, so an edge delta equals the value;
    ``None`` gives null).  A null value gives a null delta.
    """
    names = list(series_names or [k.lower() for k in series])
    monthly = monthly_summary(df, series, date_col, close_col, names)
    parts = [F.col(n) for n in names]
    if reset == "decade":
        parts.append(decade_text("month"))
    elif reset == "year":
        parts.append(F.substring("month", 1, 4))
    elif reset is not None:
        raise ValueError("reset must be 'decade', 'year' or None")
    w = Window.partitionBy(*parts).orderBy("month")
    default = None if missing_neighbour is None else float(missing_neighbour)

    def delta(c: str, fn) -> Column:
        neighbour = fn(F.col(c), 1, default) if default is not None else fn(F.col(c), 1)
        return F.col(c) - neighbour.over(w)

    return monthly.select(
        *parts[: len(names)],
        "month",
        "close_avg",
        "max_close",
        delta("close_avg", F.lag).alias("prev_avg_diff"),
        delta("close_avg", F.lead).alias("post_avg_diff"),
        delta("max_close", F.lag).alias("prev_max_diff"),
        delta("max_close", F.lead).alias("post_max_diff"),
    )


def best_day_per_year(df: DataFrame, series: Keys = ("Ticker",), date_col: str = "Date",
                      close_col: str = "Close") -> DataFrame:
    """Per series and calendar year, the whole input row with the highest close.

    Ties go to the earliest date; rows with a null close never win; a year with no close has no
    row.  Output columns are the input columns only.  The ``row_number() <= 1`` filter lets
    Spark cut each partition to its leaders before the shuffle (``WindowGroupLimit``).
    """
    w = Window.partitionBy(*_keys(series), calendar_year(date_col)).orderBy(
        F.col(close_col).desc_nulls_last(), F.col(date_col).asc()
    )
    return (
        df.where(F.col(close_col).isNotNull())
        .withColumn("_pick", F.row_number().over(w))
        .where(F.col("_pick") == 1)
        .drop("_pick")
    )


def _month_keys(series: Keys, date_col: str) -> list[Column]:
    return [*_keys(series), month_text(date_col).alias("_month")]


def monthly_rank(df: DataFrame, series: Keys = ("Ticker",), date_col: str = "Date",
                 close_col: str = "Close") -> DataFrame:
    """Every row with the rank of its close within its series' month, lowest first.

    Equal closes share a rank and leave gaps; null closes sort first.  The rank of a close is
    1 plus the number of rows of the month with a lower close, so rows are first counted per
    distinct close (partial aggregation collapses repeated rows), ranks are computed over those
    distinct closes (at most one per trading day), and the rank table is joined back to the rows.
    No window ever holds the raw rows of a month, however many copies a row has.
    """
    keys = _month_keys(series, date_col)
    names = [*series, "_month"]
    close = F.col(close_col)
    counts = df.groupBy(*keys, close.alias("_close")).agg(F.count(F.lit(1)).alias("_n"))
    w = (Window.partitionBy(*names).orderBy(F.col("_close").asc_nulls_first())
         .rowsBetween(Window.unboundedPreceding, -1))
    ranks = counts.select(*names, "_close", (F.lit(1) + F.coalesce(F.sum("_n").over(w), F.lit(0))).cast("int").alias("rank"))
    rows = df.select(*_keys(series), month_text(date_col).alias("_month"), F.col(date_col), close)
    cond = [rows[k] == ranks[k] for k in names] + [rows[close_col].eqNullSafe(ranks["_close"])]
    return rows.join(ranks, cond, "inner").select(
        *[rows[k].alias(k.lower()) for k in series],
        rows[date_col].alias("date"), rows[close_col].alias("close"), "rank",
    )


def monthly_deviation(df: DataFrame, series: Keys = ("Ticker",), date_col: str = "Date",
                      close_col: str = "Close") -> DataFrame:
    """Every row with its month's mean close, its deviation from it and its distance to the
    month's maximum close (nulls ignored by the aggregates).

    Month statistics are a partial aggregation joined back to the rows, so a month with many
    repeated rows never gathers in one window task (the join's hot keys are split by adaptive
    skew handling).
    """
    names = [*series, "_month"]
    stats = df.groupBy(*_month_keys(series, date_col)).agg(
        F.avg(close_col).alias("close_monthly_avg"), F.max(close_col).alias("_max")
    )
    rows = df.select(*_keys(series), month_text(date_col).alias("_month"), F.col(date_col), F.col(close_col))
    close = rows[close_col]
    return rows.join(stats, names, "inner").select(
        *[F.col(k).alias(k.lower()) for k in series],
        F.col(date_col).alias("date"), close.alias("close"), "close_monthly_avg",
        (close - F.col("close_monthly_avg")).alias("deviation"),
        (close - F.col("_max")).alias("diff_max"),
    )


def yearly_rise_fall_counts(df: DataFrame, factor: float = 1.15, series: Keys = ("Ticker",),
                            date_col: str = "Date", open_col: str = "Open",
                            close_col: str = "Close") -> DataFrame:
    """Per series and year after removing exact repeated rows: trading days, rising days (close
    above ``factor`` times open), falling days (close below open), and the falling share."""
    o, c = F.col(open_col), F.col(close_col)
    return (
        df.dropDuplicates()
        .groupBy(*_named_keys(series, None), calendar_year(date_col).alias("year"))
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.count_if(c > o * F.lit(float(factor))).alias("rising"),
            F.count_if(c < o).alias("falling"),
        )
        .withColumn("share_falling", F.col("falling") / F.col("days"))
    )


QUOTE_REASONS = ("null_open", "null_close", "non_positive", "high_below", "low_above")


def quote_audit(df: DataFrame, series: Keys = ("Ticker",), date_col: str = "Date") -> DataFrame:
    """One row per distinct quote row with its copy count, the sorted names of the rules it
    breaks and a status of ``clean`` or ``quarantined``.

    Rules: ``null_open``/``null_close`` (the value is null), ``non_positive`` (a price is <= 0),
    ``high_below`` (High < max(Open, Close)), ``low_above`` (Low > min(Open, Close)).  As in SQL
    a comparison involving null passes.
    """
    cols = df.columns
    o, h, lo, c, a = (F.col(n) for n in ("Open", "High", "Low", "Close", "Adj_Close"))
    non_pos = (o <= 0) | (h <= 0) | (lo <= 0) | (c <= 0) | (a <= 0)
    high_below = (h < o) | (h < c)
    low_above = (lo > o) | (lo > c)
    flags = [
        F.when(o.isNull(), F.lit("null_open")),
        F.when(c.isNull(), F.lit("null_close")),
        F.when(F.coalesce(non_pos, F.lit(False)), F.lit("non_positive")),
        F.when(F.coalesce(high_below, F.lit(False)), F.lit("high_below")),
        F.when(F.coalesce(low_above, F.lit(False)), F.lit("low_above")),
    ]
    reasons = F.array_sort(F.array_compact(F.array(*flags)))
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    return counted.select(
        *_named_keys(series, None),
        F.col(date_col).alias("date"),
        "copies",
        reasons.alias("reasons"),
        F.when(F.size(reasons) == 0, F.lit("clean")).otherwise(F.lit("quarantined")).alias("status"),
        *[F.col(n) for n in cols if n not in set(series) | {date_col}],
    )


def close_quantiles_by_year(df: DataFrame, series: Keys = ("Ticker",), date_col: str = "Date",
                            close_col: str = "Close", accuracy: int = 10_000) -> DataFrame:
    """Per series and year with a close: exact count and approximate median and 90th percentile.

    ``percentile_approx`` keeps a mergeable sketch per group, so it aggregates partially before
    the shuffle and never gathers a group's values; rank error is at most ``n / accuracy``.
    """
    c = F.col(close_col)
    q = F.percentile_approx(c, [0.5, 0.9], accuracy)
    return (
        df.where(c.isNotNull())
        .groupBy(*_named_keys(series, None), calendar_year(date_col).alias("year"))
        .agg(F.count(c).alias("n"), q.alias("_q"))
        .select(*[k.lower() for k in series], "year", "n",
                F.col("_q")[0].alias("median"), F.col("_q")[1].alias("p90"))
    )


def volume_profile(df: DataFrame, share: float = 0.9, series: Keys = ("Ticker",), date_col: str = "Date",
                   volume_col: str = "Volume") -> DataFrame:
    """Per series and weekday (1 = Monday): days with a volume, their mean and their exact 90th percentile.

    Exact repeated rows count once.  The percentile is a volume that occurred: the one at position
    ``ceil(share * days)`` in rising order.  Days without a volume only keep their weekday listed.
    """
    volume = F.col(volume_col)
    return (
        df.distinct()
        .groupBy(*_named_keys(series, None), (F.weekday(date_col) + 1).alias("weekday"))
        .agg(
            F.count(volume).alias("days"),
            F.avg(volume).alias("avg_volume"),
            F.expr(f"percentile_disc({float(share)}) WITHIN GROUP (ORDER BY `{volume_col}`)").cast("bigint").alias("p90_volume"),
        )
    )


def price_gaps(df: DataFrame, threshold: float = 0.10, series: Keys = ("Ticker",), date_col: str = "Date",
               open_col: str = "Open", close_col: str = "Close") -> DataFrame:
    """Trading days whose open moved more than ``threshold`` (as a fraction) away from the
    previous trading day's close of the same series.

    Exact repeated rows are removed first, so a repeat is not its own previous day; days are
    ordered by date within each series (missing days are skipped, not filled).  Rows whose open
    or previous close is null, or whose previous close is 0, have no gap.
    """
    w = Window.partitionBy(*_keys(series)).orderBy(F.col(date_col))
    prev = F.lag(F.col(close_col)).over(w)
    rows = df.dropDuplicates().select(
        *_named_keys(series, None), F.col(date_col).alias("date"), prev.alias("prev_close"),
        F.col(open_col).alias("open"),
    )
    gap = F.try_divide(F.col("open"), F.col("prev_close")) - F.lit(1.0)
    return rows.withColumn("gap", F.when(F.col("prev_close") != 0, gap)).where(F.abs("gap") > F.lit(float(threshold)))


def text_lines(df: DataFrame, columns: Sequence[str], sep: str = ",") -> Column:
    """The row as one text line: values in Spark's default text form, joined by ``sep`` with no
    quoting, a null spelled ``null``."""
    return F.array_join(F.array(*[F.col(c).cast("string") for c in columns]), sep, "null")
