"""Rental-store report jobs over a folder of tables (``rental``, ``payment``, ``inventory``,
``film``, ``renter``, ``actor``, ``film_actor``, ``film_category``, ``category``).

Each job takes ``(spark, tables_dir)`` and returns a DataFrame.  The ``*_SQL`` constants state the
same results in plain SQL over the tables as views, for checking the jobs against another engine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import accounts, affinity, catalog, periods, rentals, sales, segments
from tessera.sources.tables import read_table

# Parameters the scheduled reports run with.
BALANCE_AS_OF = "2023-07-01 00:00:00"
REWARDS_AS_OF = "2024-04-15"
REWARDS_MIN_COUNT = 1
REWARDS_MIN_AMOUNT = 5.00
RENTAL_SPAN = ("2021-01", "2024-12")


def _t(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]


# Shared SQL pieces: newest version per rental, unique payments, rentals with their film terms.
_CUR = """cur AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1)"""
_PAY = """pay AS (SELECT DISTINCT * FROM payment)"""
_TERMS = """terms AS (
  SELECT c.*, i.store_id, i.film_id, f.rental_duration, f.rental_rate, f.rating,
         CASE WHEN c.return_date IS NOT NULL AND c.return_date >= c.rental_date
              THEN greatest(date_diff('microsecond', c.rental_date, c.return_date) // 86400000000
                            - f.rental_duration, 0)
              ELSE 0 END AS late_days
  FROM cur c JOIN inventory i ON c.inventory_id = i.inventory_id JOIN film f ON i.film_id = f.film_id)"""
_OPEN = """open_items AS (SELECT DISTINCT inventory_id FROM cur WHERE return_date IS NULL)"""


# --- stock --------------------------------------------------------------------------------------

def inventory_in_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every copy with whether it is in the store now."""
    inventory, rental = _t(spark, tables_dir, "inventory", "rental")
    return rentals.inventory_in_stock(inventory, rental)


INVENTORY_IN_STOCK_SQL = f"""
WITH {_CUR}, {_OPEN}
SELECT i.inventory_id, i.film_id, i.store_id, o.inventory_id IS NULL AS in_stock
FROM inventory i LEFT JOIN open_items o ON i.inventory_id = o.inventory_id
"""


def film_in_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The copies of each film at each store that are in stock now."""
    inventory, rental = _t(spark, tables_dir, "inventory", "rental")
    return rentals.film_in_stock(inventory, rental)


FILM_IN_STOCK_SQL = f"""
WITH {_CUR}, {_OPEN}
SELECT film_id, store_id, inventory_id FROM inventory
WHERE inventory_id NOT IN (SELECT inventory_id FROM open_items)
"""


def film_not_in_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The copies of each film at each store that are out on rental now."""
    inventory, rental = _t(spark, tables_dir, "inventory", "rental")
    return rentals.film_not_in_stock(inventory, rental)


FILM_NOT_IN_STOCK_SQL = f"""
WITH {_CUR}, {_OPEN}
SELECT film_id, store_id, inventory_id FROM inventory
WHERE inventory_id IN (SELECT inventory_id FROM open_items)
"""


def inventory_holder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every copy with the customer who has it out now, if any."""
    inventory, rental = _t(spark, tables_dir, "inventory", "rental")
    return rentals.inventory_holder(inventory, rental)


INVENTORY_HOLDER_SQL = f"""
WITH {_CUR},
h AS (SELECT inventory_id, arg_max(customer_id, (rental_date, rental_id)) AS customer_id
      FROM cur WHERE return_date IS NULL GROUP BY inventory_id)
SELECT i.inventory_id, h.customer_id FROM inventory i LEFT JOIN h ON i.inventory_id = h.inventory_id
"""


def film_stock_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per film and store: copies held, out now and in stock."""
    inventory, rental = _t(spark, tables_dir, "inventory", "rental")
    return rentals.film_stock_summary(inventory, rental)


FILM_STOCK_SUMMARY_SQL = f"""
WITH {_CUR}, {_OPEN}
SELECT film_id, store_id, count(*) AS copies, count(o.inventory_id) AS out,
       count(*) - count(o.inventory_id) AS in_stock
FROM inventory i LEFT JOIN open_items o ON i.inventory_id = o.inventory_id
GROUP BY film_id, store_id
"""


def inventory_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per copy: times rented, hours out, last rental."""
    inventory, rental = _t(spark, tables_dir, "inventory", "rental")
    return rentals.inventory_turnover(inventory, rental)


INVENTORY_TURNOVER_SQL = f"""
WITH {_CUR},
r AS (SELECT inventory_id, count(*) AS rentals,
             sum(CASE WHEN return_date IS NOT NULL AND return_date >= rental_date
                      THEN date_diff('microsecond', rental_date, return_date) / 3600000000.0 END) AS hours_out,
             max(rental_date) AS last_rental
      FROM cur GROUP BY inventory_id)
SELECT i.inventory_id, i.film_id, i.store_id, coalesce(r.rentals, 0) AS rentals,
       CAST(coalesce(r.hours_out, 0) AS DOUBLE) AS hours_out, r.last_rental
FROM inventory i LEFT JOIN r ON i.inventory_id = r.inventory_id
"""


# --- lateness -----------------------------------------------------------------------------------

def overdue_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per current rental: allowed days and whole days kept beyond them."""
    rental, inventory, film = _t(spark, tables_dir, "rental", "inventory", "film")
    return rentals.overdue_report(rental, inventory, film)


OVERDUE_DAYS_SQL = f"""
WITH {_CUR}, {_TERMS}
SELECT rental_id, rental_duration AS days_allowed, CAST(late_days AS BIGINT) AS overdue_days FROM terms
"""


def late_returns_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month of rental: rentals, returned, open, late, late days owed."""
    rental, inventory, film = _t(spark, tables_dir, "rental", "inventory", "film")
    return rentals.late_returns_by_month(rental, inventory, film)


LATE_RETURNS_BY_MONTH_SQL = f"""
WITH {_CUR}, {_TERMS}
SELECT strftime(rental_date, '%Y-%m') AS month, count(*) AS rentals, count(return_date) AS returned,
       count(*) FILTER (WHERE return_date IS NULL) AS open, count(*) FILTER (WHERE late_days > 0) AS late,
       CAST(sum(late_days) AS BIGINT) AS late_days
FROM terms GROUP BY 1
"""


def late_fee_collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month of rental: late fees owed, paid beyond the rental rate, and collected."""
    rental, inventory, film, payment = _t(spark, tables_dir, "rental", "inventory", "film", "payment")
    return rentals.late_fee_collection(rental, inventory, film, payment)


LATE_FEE_COLLECTION_SQL = f"""
WITH {_CUR}, {_PAY}, {_TERMS},
p AS (SELECT rental_id, sum(amount) AS paid FROM pay GROUP BY 1),
o AS (SELECT strftime(rental_date, '%Y-%m') AS month, late_days AS fee,
             greatest(coalesce(p.paid - t.rental_rate, 0), 0) AS excess
      FROM terms t LEFT JOIN p ON t.rental_id = p.rental_id)
SELECT month, count(*) AS rentals, count(*) FILTER (WHERE fee > 0) AS late_rentals,
       CAST(sum(fee) AS DECIMAL(38,2)) AS late_fees, CAST(sum(excess) AS DECIMAL(38,2)) AS excess_paid,
       CAST(sum(least(fee, excess)) AS DECIMAL(38,2)) AS late_fees_paid
FROM o GROUP BY 1
"""


def month_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rental: last day of its month, first day of the month three months back."""
    (rental,) = _t(spark, tables_dir, "rental")
    return rentals.month_bounds(rental)


MONTH_BOUNDS_SQL = """
SELECT rental_id, min(rental_date) AS rental_date, CAST(last_day(min(rental_date)) AS DATE) AS month_end,
       CAST(date_trunc('month', min(rental_date)) - INTERVAL 3 MONTH AS DATE) AS back3_start
FROM rental GROUP BY rental_id
"""


# --- balances and rewards -----------------------------------------------------------------------

def customer_balance(spark: SparkSession, tables_dir: str, as_of: str = BALANCE_AS_OF) -> DataFrame:
    """Each renter's balance at ``as_of``."""
    renter, rental, inventory, film, payment = _t(spark, tables_dir, "renter", "rental", "inventory", "film", "payment")
    return rentals.customer_balance(renter, rental, inventory, film, payment, as_of)


CUSTOMER_BALANCE_SQL = f"""
WITH {_CUR}, {_PAY}, {_TERMS},
f AS (SELECT customer_id, sum(rental_rate) AS rent_fees, sum(late_days) AS late_fees
      FROM terms WHERE rental_date <= TIMESTAMP '{BALANCE_AS_OF}' GROUP BY customer_id),
p AS (SELECT customer_id, sum(amount) AS payments FROM pay
      WHERE payment_date <= TIMESTAMP '{BALANCE_AS_OF}' GROUP BY customer_id)
SELECT r.customer_id,
       CAST(coalesce(f.rent_fees, 0) AS DECIMAL(38,2)) AS rent_fees,
       CAST(coalesce(f.late_fees, 0) AS BIGINT) AS late_fees,
       CAST(coalesce(p.payments, 0) AS DECIMAL(38,2)) AS payments,
       CAST(coalesce(f.rent_fees, 0) + coalesce(f.late_fees, 0) - coalesce(p.payments, 0) AS DECIMAL(38,2)) AS balance
FROM renter r LEFT JOIN f ON r.customer_id = f.customer_id LEFT JOIN p ON r.customer_id = p.customer_id
"""


def month_end_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every renter's balance at the end of every month of the rental span."""
    renter, rental, inventory, film, payment = _t(spark, tables_dir, "renter", "rental", "inventory", "film", "payment")
    return rentals.month_end_balances(renter, rental, inventory, film, payment, *RENTAL_SPAN)


MONTH_END_BALANCES_SQL = f"""
WITH {_CUR}, {_PAY}, {_TERMS},
months AS (SELECT m::DATE AS m FROM generate_series(DATE '2021-01-01', DATE '2024-12-01', INTERVAL 1 MONTH) g(m)),
ev AS (SELECT customer_id, rental_date AS t, rental_rate + late_days AS delta FROM terms
       UNION ALL SELECT customer_id, payment_date, -amount FROM pay)
SELECT r.customer_id, strftime(m.m, '%Y-%m') AS month,
       CAST(coalesce((SELECT sum(delta) FROM ev WHERE ev.customer_id = r.customer_id
                      AND ev.t < m.m + INTERVAL 1 MONTH), 0) AS DECIMAL(38,2)) AS balance
FROM renter r, months m
"""


def rewards_report(spark: SparkSession, tables_dir: str, as_of: str = REWARDS_AS_OF,
                   min_count: int = REWARDS_MIN_COUNT, min_amount: float = REWARDS_MIN_AMOUNT) -> DataFrame:
    """Renters whose payments three months before ``as_of`` exceed both thresholds."""
    renter, payment = _t(spark, tables_dir, "renter", "payment")
    return rentals.rewards_report(renter, payment, as_of, min_count, min_amount)


REWARDS_REPORT_SQL = f"""
WITH {_PAY},
q AS (SELECT customer_id FROM pay
      WHERE payment_date >= TIMESTAMP '2024-01-01 00:00:00' AND payment_date <= TIMESTAMP '2024-01-31 00:00:00'
      GROUP BY customer_id HAVING count(*) > {REWARDS_MIN_COUNT} AND sum(amount) > {REWARDS_MIN_AMOUNT})
SELECT * FROM renter WHERE customer_id IN (SELECT customer_id FROM q)
"""


def rewards_all_months(spark: SparkSession, tables_dir: str, min_count: int = REWARDS_MIN_COUNT,
                       min_amount: float = REWARDS_MIN_AMOUNT) -> DataFrame:
    """For every month of the span, the renters who qualify for the rewards report about it."""
    renter, payment = _t(spark, tables_dir, "renter", "payment")
    return rentals.rewards_all_months(renter, payment, min_count, min_amount, *RENTAL_SPAN)


REWARDS_ALL_MONTHS_SQL = f"""
WITH {_PAY}
SELECT strftime(payment_date, '%Y-%m') AS month, customer_id, count(*) AS payments,
       CAST(sum(amount) AS DECIMAL(38,2)) AS total
FROM pay
WHERE payment_date <= CAST(last_day(payment_date) AS TIMESTAMP)
  AND strftime(payment_date, '%Y-%m') BETWEEN '2021-01' AND '2024-12'
  AND customer_id IN (SELECT customer_id FROM renter)
GROUP BY 1, 2 HAVING count(*) > {REWARDS_MIN_COUNT} AND sum(amount) > {REWARDS_MIN_AMOUNT}
"""


def renter_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per renter: rentals, open rentals, first and last rental, payments, amount paid."""
    renter, rental, payment = _t(spark, tables_dir, "renter", "rental", "payment")
    return rentals.renter_activity_summary(renter, rental, payment)


RENTER_ACTIVITY_SUMMARY_SQL = f"""
WITH {_CUR}, {_PAY},
r AS (SELECT customer_id, count(*) AS rentals, count(*) FILTER (WHERE return_date IS NULL) AS open_rentals,
             min(rental_date) AS first_rental, max(rental_date) AS last_rental FROM cur GROUP BY 1),
p AS (SELECT customer_id, count(*) AS payments, sum(amount) AS paid FROM pay GROUP BY 1)
SELECT c.customer_id, coalesce(r.rentals, 0) AS rentals, coalesce(r.open_rentals, 0) AS open_rentals,
       r.first_rental, r.last_rental, coalesce(p.payments, 0) AS payments,
       CAST(coalesce(p.paid, 0) AS DECIMAL(38,2)) AS paid
FROM renter c LEFT JOIN r ON c.customer_id = r.customer_id LEFT JOIN p ON c.customer_id = p.customer_id
"""


CHURN_AS_OF = "2024-07-01 00:00:00"
CHURN_MONTHS = 6


def renter_churn(spark: SparkSession, tables_dir: str, as_of: str = CHURN_AS_OF,
                 months: int = CHURN_MONTHS) -> DataFrame:
    """Renters with no rental in the ``months`` months before ``as_of``, and what they paid."""
    renter, rental, payment = _t(spark, tables_dir, "renter", "rental", "payment")
    return rentals.renter_churn(renter, rental, payment, as_of, months)


RENTER_CHURN_SQL = f"""
WITH {_CUR}, {_PAY},
r AS (SELECT customer_id, max(rental_date) AS last_rental, count(*) AS rentals FROM cur
      WHERE rental_date <= TIMESTAMP '{CHURN_AS_OF}' GROUP BY 1),
p AS (SELECT customer_id, count(*) AS payments, sum(amount) AS paid FROM pay
      WHERE payment_date <= TIMESTAMP '{CHURN_AS_OF}' GROUP BY 1)
SELECT c.customer_id, r.last_rental, r.rentals, coalesce(p.payments, 0) AS payments,
       CAST(coalesce(p.paid, 0) AS DECIMAL(38,2)) AS paid
FROM renter c JOIN r ON c.customer_id = r.customer_id LEFT JOIN p ON c.customer_id = p.customer_id
WHERE r.last_rental < CAST(CAST(TIMESTAMP '{CHURN_AS_OF}' AS DATE) - INTERVAL {CHURN_MONTHS} MONTH AS TIMESTAMP)
"""


def payment_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per current rental: payments, amount paid, unpaid flag, prepaid flag."""
    rental, payment = _t(spark, tables_dir, "rental", "payment")
    return rentals.payment_reconciliation(rental, payment)


PAYMENT_RECONCILIATION_SQL = f"""
WITH {_CUR}, {_PAY},
p AS (SELECT rental_id, count(*) AS payments, sum(amount) AS paid, min(payment_date) AS first_paid
      FROM pay WHERE rental_id IS NOT NULL GROUP BY 1)
SELECT c.rental_id, c.customer_id, coalesce(p.payments, 0) AS payments,
       CAST(coalesce(p.paid, 0) AS DECIMAL(38,2)) AS paid, coalesce(p.payments, 0) = 0 AS unpaid,
       coalesce(p.first_paid < c.rental_date, false) AS prepaid
FROM cur c LEFT JOIN p ON c.rental_id = p.rental_id
"""


def renter_duplicate_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Email addresses shared by several renters once case and surrounding spaces are ignored."""
    (renter,) = _t(spark, tables_dir, "renter")
    return rentals.renter_duplicate_emails(renter)


RENTER_DUPLICATE_EMAILS_SQL = """
SELECT lower(trim(email)) AS email_norm, count(DISTINCT customer_id) AS renters,
       list_sort(list(DISTINCT customer_id)) AS customer_ids
FROM renter WHERE email IS NOT NULL GROUP BY 1 HAVING count(DISTINCT customer_id) >= 2
"""


def approx_distinct_renters_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store and month: exact distinct rentals, estimated distinct renters."""
    rental, inventory = _t(spark, tables_dir, "rental", "inventory")
    return rentals.approx_distinct_renters_by_month(rental, inventory)


def approx_rental_hours_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store and rating: exact count, approximate median and 90th percentile hours kept."""
    rental, inventory, film = _t(spark, tables_dir, "rental", "inventory", "film")
    return rentals.approx_rental_hours_quantiles(rental, inventory, film)


def store_utilisation_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store and month end of the span: copies, copies out, share out."""
    rental, inventory = _t(spark, tables_dir, "rental", "inventory")
    return rentals.store_utilisation_by_month(rental, inventory, *RENTAL_SPAN)


STORE_UTILISATION_BY_MONTH_SQL = f"""
WITH {_CUR},
months AS (SELECT m::DATE AS m FROM generate_series(DATE '2021-01-01', DATE '2024-12-01', INTERVAL 1 MONTH) g(m)),
o AS (SELECT DISTINCT c.inventory_id, months.m FROM cur c JOIN months
        ON c.rental_date < months.m + INTERVAL 1 MONTH
       AND (c.return_date IS NULL OR c.return_date >= months.m + INTERVAL 1 MONTH)),
n AS (SELECT i.store_id, o.m, count(*) AS out FROM o JOIN inventory i ON o.inventory_id = i.inventory_id GROUP BY 1, 2),
c AS (SELECT store_id, count(*) AS copies FROM inventory GROUP BY 1)
SELECT c.store_id, strftime(months.m, '%Y-%m') AS month, c.copies, coalesce(n.out, 0) AS out,
       coalesce(n.out, 0) / c.copies AS share_out
FROM c CROSS JOIN months LEFT JOIN n ON n.store_id = c.store_id AND n.m = months.m
"""


# --- sales --------------------------------------------------------------------------------------

_SALES_CHAIN = f"""
{_CUR}, {_PAY},
chain AS (SELECT p.payment_id, p.amount, p.payment_date, i.film_id, i.store_id
          FROM pay p JOIN cur c ON p.rental_id = c.rental_id JOIN inventory i ON c.inventory_id = i.inventory_id)"""


def sales_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total payments per film category, largest first."""
    payment, rental, inventory, film_category, category = _t(
        spark, tables_dir, "payment", "rental", "inventory", "film_category", "category")
    return sales.sales_by_category(payment, rental, inventory, film_category, category)


SALES_BY_CATEGORY_SQL = f"""
WITH {_SALES_CHAIN}
SELECT cat.name AS category, CAST(sum(amount) AS DECIMAL(38,2)) AS total_sales
FROM chain JOIN film_category fc ON chain.film_id = fc.film_id JOIN category cat ON fc.category_id = cat.category_id
GROUP BY cat.name ORDER BY total_sales DESC, category
"""


def category_monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments per film category and calendar month."""
    payment, rental, inventory, film_category, category = _t(
        spark, tables_dir, "payment", "rental", "inventory", "film_category", "category")
    return sales.category_monthly_sales(payment, rental, inventory, film_category, category)


CATEGORY_MONTHLY_SALES_SQL = f"""
WITH {_SALES_CHAIN}
SELECT cat.name AS category, strftime(payment_date, '%Y-%m') AS month, count(DISTINCT payment_id) AS payments,
       CAST(sum(amount) AS DECIMAL(38,2)) AS total
FROM chain JOIN film_category fc ON chain.film_id = fc.film_id JOIN category cat ON fc.category_id = cat.category_id
GROUP BY 1, 2
"""


def store_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments per store and calendar month."""
    payment, rental, inventory = _t(spark, tables_dir, "payment", "rental", "inventory")
    return sales.store_monthly_revenue(payment, rental, inventory)


STORE_MONTHLY_REVENUE_SQL = f"""
WITH {_CUR}, {_PAY}
SELECT i.store_id, strftime(p.payment_date, '%Y-%m') AS month, count(*) AS payments,
       CAST(sum(p.amount) AS DECIMAL(38,2)) AS total
FROM pay p LEFT JOIN cur c ON p.rental_id = c.rental_id LEFT JOIN inventory i ON c.inventory_id = i.inventory_id
GROUP BY 1, 2
"""


def top_renters_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten customers with the highest payment totals in each month."""
    (payment,) = _t(spark, tables_dir, "payment")
    return sales.top_renters_per_month(payment)


TOP_RENTERS_PER_MONTH_SQL = f"""
WITH {_PAY},
t AS (SELECT strftime(payment_date, '%Y-%m') AS month, customer_id, CAST(sum(amount) AS DECIMAL(38,2)) AS total,
             count(*) AS payments FROM pay GROUP BY 1, 2)
SELECT month, CAST(rank AS INTEGER) AS rank, customer_id, total, payments FROM (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY total DESC, customer_id) AS rank FROM t)
WHERE rank <= 10
"""


def film_popularity_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most rented films of each month."""
    rental, inventory, film = _t(spark, tables_dir, "rental", "inventory", "film")
    return sales.film_popularity_by_month(rental, inventory, film)


FILM_POPULARITY_BY_MONTH_SQL = """
WITH r AS (SELECT DISTINCT rental_id, rental_date, inventory_id FROM rental),
c AS (SELECT strftime(r.rental_date, '%Y-%m') AS month, f.film_id, f.title, count(*) AS rentals
      FROM r JOIN inventory i ON r.inventory_id = i.inventory_id JOIN film f ON i.film_id = f.film_id
      GROUP BY 1, 2, 3)
SELECT month, CAST(rank AS INTEGER) AS rank, film_id, title, rentals FROM (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY rentals DESC, film_id) AS rank FROM c)
WHERE rank <= 20
"""


def category_return_behaviour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category and month: rentals, returns, mean hours kept and share returned late."""
    rental, inventory, film, film_category, category = _t(
        spark, tables_dir, "rental", "inventory", "film", "film_category", "category")
    return sales.category_return_behaviour(rental, inventory, film, film_category, category)


CATEGORY_RETURN_BEHAVIOUR_SQL = f"""
WITH {_CUR}, {_TERMS},
links AS (SELECT DISTINCT fc.film_id, c.name AS category FROM film_category fc JOIN category c ON fc.category_id = c.category_id),
t AS (SELECT *, return_date IS NOT NULL AND return_date >= rental_date AS ret FROM terms)
SELECT l.category, strftime(t.rental_date, '%Y-%m') AS month, count(*) AS rentals,
       count(*) FILTER (WHERE ret) AS returned,
       sum(CASE WHEN ret THEN date_diff('microsecond', rental_date, return_date) / 3600000000.0 END)
         / nullif(count(*) FILTER (WHERE ret), 0) AS mean_hours_kept,
       CAST(count(*) FILTER (WHERE ret AND late_days > 0) AS DOUBLE) / nullif(count(*) FILTER (WHERE ret), 0) AS late_share
FROM t JOIN links l ON t.film_id = l.film_id GROUP BY 1, 2
"""


def actor_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments credited to each actor through the films they appear in."""
    payment, rental, inventory, film_actor, actor = _t(
        spark, tables_dir, "payment", "rental", "inventory", "film_actor", "actor")
    return sales.actor_revenue(payment, rental, inventory, film_actor, actor)


ACTOR_REVENUE_SQL = f"""
WITH {_SALES_CHAIN},
fa AS (SELECT DISTINCT actor_id, film_id FROM film_actor WHERE actor_id IN (SELECT actor_id FROM actor))
SELECT a.actor_id, a.first_name, a.last_name, count(DISTINCT chain.film_id) AS films,
       count(DISTINCT payment_id) AS payments, CAST(sum(amount) AS DECIMAL(38,2)) AS revenue
FROM chain JOIN fa ON chain.film_id = fa.film_id JOIN actor a ON fa.actor_id = a.actor_id
GROUP BY 1, 2, 3
"""


# --- catalogue ----------------------------------------------------------------------------------

def family_films(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Films with a rental rate above 1 rated exactly G or PG."""
    (film,) = _t(spark, tables_dir, "film")
    return catalog.family_films(film)


FAMILY_FILMS_SQL = """
SELECT * FROM film WHERE rental_rate > 1 AND rating IN ('G', 'PG')
"""


def actor_film_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per actor name: distinct film titles and languages, in report order."""
    actor, film_actor, film = _t(spark, tables_dir, "actor", "film_actor", "film")
    return catalog.actor_film_counts(actor, film_actor, film)


ACTOR_FILM_COUNTS_SQL = """
SELECT a.first_name, a.last_name, count(DISTINCT f.title) AS films, count(DISTINCT f.language_id) AS languages
FROM actor a JOIN film_actor fa ON a.actor_id = fa.actor_id JOIN film f ON fa.film_id = f.film_id
GROUP BY 1, 2 ORDER BY languages DESC, films DESC, first_name, last_name
"""


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` rows of the actor film counts in report order, numbered."""
    report = actor_film_counts(spark, tables_dir)
    order = [F.col("languages").desc(), F.col("films").desc(), F.col("first_name").asc(), F.col("last_name").asc()]
    return catalog.preview_rows(report, order, n).select("rank", "first_name", "last_name", "films", "languages")


PREVIEW_ROWS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY languages DESC, films DESC, first_name, last_name) AS INTEGER) AS rank,
       first_name, last_name, films, languages
FROM ({ACTOR_FILM_COUNTS_SQL}) t ORDER BY rank LIMIT 20
"""


def film_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per film and category with its cast list."""
    film, film_category, category, film_actor, actor = _t(
        spark, tables_dir, "film", "film_category", "category", "film_actor", "actor")
    return catalog.film_list(film, film_category, category, film_actor, actor)


_FILM_LIST_SQL = """
WITH names AS (
  SELECT fa.film_id, string_agg({name}, ', ' ORDER BY {name}) AS actors
  FROM film_actor fa JOIN actor a ON fa.actor_id = a.actor_id GROUP BY fa.film_id)
SELECT f.film_id AS fid, f.title, f.description, c.name AS category, f.rental_rate AS price, f.length, f.rating,
       n.actors
FROM film f
JOIN (SELECT DISTINCT fc.film_id, c.name FROM film_category fc JOIN category c ON fc.category_id = c.category_id) c
  ON f.film_id = c.film_id
JOIN names n ON f.film_id = n.film_id
"""
FILM_LIST_SQL = _FILM_LIST_SQL.format(name="a.first_name || ' ' || a.last_name")


def film_list_capitalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The film list with cast names capitalised and run together."""
    film, film_category, category, film_actor, actor = _t(
        spark, tables_dir, "film", "film_category", "category", "film_actor", "actor")
    return catalog.film_list(film, film_category, category, film_actor, actor, capitalized=True)


FILM_LIST_CAPITALIZED_SQL = _FILM_LIST_SQL.format(
    name="upper(substr(a.first_name, 1, 1)) || lower(substr(a.first_name, 2)) "
         "|| upper(substr(a.last_name, 1, 1)) || lower(substr(a.last_name, 2))")


def actor_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every actor with their titles listed per category."""
    actor, film_actor, film_category, category, film = _t(
        spark, tables_dir, "actor", "film_actor", "film_category", "category", "film")
    return catalog.actor_info(actor, film_actor, film_category, category, film)


ACTOR_INFO_SQL = """
WITH e AS (
  SELECT fa.actor_id, c.name || ': ' || string_agg(f.title, ', ' ORDER BY f.title) AS entry
  FROM film_actor fa JOIN film_category fc ON fa.film_id = fc.film_id
  JOIN category c ON fc.category_id = c.category_id JOIN film f ON fa.film_id = f.film_id
  GROUP BY fa.actor_id, c.name),
i AS (SELECT actor_id, string_agg(DISTINCT entry, ', ' ORDER BY entry) AS film_info FROM e GROUP BY actor_id)
SELECT a.actor_id, a.first_name, a.last_name, i.film_info FROM actor a LEFT JOIN i ON a.actor_id = i.actor_id
"""


def group_concat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per film, the cast's last names joined, with and without repeats."""
    film_actor, actor = _t(spark, tables_dir, "film_actor", "actor")
    return catalog.cast_last_names(film_actor, actor)


GROUP_CONCAT_SQL = """
SELECT fa.film_id, string_agg(a.last_name, ', ' ORDER BY a.last_name) AS names,
       string_agg(DISTINCT a.last_name, ', ' ORDER BY a.last_name) AS distinct_names
FROM film_actor fa LEFT JOIN actor a ON fa.actor_id = a.actor_id GROUP BY fa.film_id
"""


def capitalize_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Renter names with a capital first letter and the rest lower case."""
    (renter,) = _t(spark, tables_dir, "renter")
    return catalog.capitalize_names(renter)


CAPITALIZE_NAMES_SQL = """
SELECT customer_id, upper(substr(first_name, 1, 1)) || lower(substr(first_name, 2)) AS first_cap,
       upper(substr(last_name, 1, 1)) || lower(substr(last_name, 2)) AS last_cap
FROM renter
"""


def overlapping_rentals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of rentals that hold the same copy at the same time."""
    return periods.overlapping_rentals(read_table(spark, tables_dir, "rental"))


OVERLAPPING_RENTALS_SQL = f"""
WITH {_CUR},
held AS (SELECT *, coalesce(return_date, 'infinity') AS until FROM cur WHERE return_date IS NULL OR return_date > rental_date)
SELECT a.inventory_id, a.rental_id AS first_rental_id, b.rental_id AS second_rental_id, b.rental_date AS overlap_start,
       least(a.return_date, b.return_date) AS overlap_end
FROM held a JOIN held b ON a.inventory_id = b.inventory_id AND b.rental_date < a.until
     AND (a.rental_date < b.rental_date OR a.rental_date = b.rental_date AND a.rental_id < b.rental_id)
"""


def film_copy_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per film and store, how many copies were ever out at once and how often none was left."""
    return periods.copy_demand(*_t(spark, tables_dir, "inventory", "rental"))


FILM_COPY_DEMAND_SQL = f"""
WITH {_CUR},
held AS (SELECT inventory_id, rental_date AS a, coalesce(return_date, 'infinity') AS b FROM cur
         WHERE return_date IS NULL OR return_date > rental_date),
moments AS (SELECT DISTINCT i.film_id, i.store_id, t.ts FROM inventory i JOIN (
              SELECT inventory_id, a AS ts FROM held UNION SELECT inventory_id, b FROM held WHERE b < 'infinity') t
            ON t.inventory_id = i.inventory_id),
levels AS (SELECT m.film_id, m.store_id, m.ts, count(DISTINCT h.inventory_id) AS out
           FROM moments m JOIN inventory i ON i.film_id = m.film_id AND i.store_id = m.store_id
           LEFT JOIN held h ON h.inventory_id = i.inventory_id AND h.a <= m.ts AND h.b > m.ts GROUP BY ALL),
copies AS (SELECT film_id, store_id, count(*) AS copies FROM inventory GROUP BY ALL),
steps AS (SELECT l.*, copies, coalesce(lag(out) OVER (PARTITION BY l.film_id, l.store_id ORDER BY ts), 0) AS before
          FROM levels l JOIN copies c ON c.film_id = l.film_id AND c.store_id = l.store_id)
SELECT c.film_id, c.store_id, c.copies, coalesce(max(out), 0) AS peak_out,
       arg_min(ts, (-out, ts)) FILTER (WHERE out > 0) AS peak_from, count(*) FILTER (WHERE out = s.copies AND before < out) AS times_all_out
FROM copies c LEFT JOIN steps s ON s.film_id = c.film_id AND s.store_id = c.store_id GROUP BY ALL
"""


def balance_ageing(spark: SparkSession, tables_dir: str, as_of: str = BALANCE_AS_OF) -> DataFrame:
    """What each renter owes at a moment, split by the age of the debt."""
    return accounts.balance_ageing(*_t(spark, tables_dir, "renter", "rental", "inventory", "film", "payment"), as_of)


BALANCE_AGEING_SQL = f"""
WITH {_CUR}, {_PAY},
charges AS (
  SELECT customer_id, rental_date AS ts, rental_rate + CASE WHEN return_date IS NULL THEN 0
         ELSE greatest(date_diff('microsecond', rental_date, return_date) // 86400000000 - rental_duration, 0) END AS charge
  FROM cur JOIN inventory i ON cur.inventory_id = i.inventory_id JOIN film f ON f.film_id = i.film_id
  WHERE rental_date <= TIMESTAMP '{BALANCE_AS_OF}'
  UNION ALL SELECT customer_id, payment_date, -amount FROM pay WHERE amount < 0 AND payment_date <= TIMESTAMP '{BALANCE_AS_OF}'),
paid AS (SELECT customer_id, sum(amount) AS paid FROM pay WHERE amount >= 0 AND payment_date <= TIMESTAMP '{BALANCE_AS_OF}' GROUP BY 1),
-- Each charge in order of time, with what is still unpaid of it.
open AS (
  SELECT c.customer_id, date_diff('microsecond', ts, TIMESTAMP '{BALANCE_AS_OF}') // 86400000000 AS age,
         least(charge, greatest(sum(charge) OVER (PARTITION BY c.customer_id ORDER BY ts ROWS UNBOUNDED PRECEDING) - coalesce(paid, 0), 0)) AS due
  FROM charges c LEFT JOIN paid p ON p.customer_id = c.customer_id),
dues AS (SELECT customer_id, sum(due) FILTER (WHERE age < 30) AS a, sum(due) FILTER (WHERE age BETWEEN 30 AND 59) AS b,
                sum(due) FILTER (WHERE age BETWEEN 60 AND 89) AS c, sum(due) FILTER (WHERE age >= 90) AS d FROM open GROUP BY 1),
total AS (SELECT customer_id, sum(charge) AS charged FROM charges GROUP BY 1)
SELECT r.customer_id, CAST(coalesce(a, 0) AS DECIMAL(38,2)) AS due_0_29, CAST(coalesce(b, 0) AS DECIMAL(38,2)) AS due_30_59,
       CAST(coalesce(c, 0) AS DECIMAL(38,2)) AS due_60_89, CAST(coalesce(d, 0) AS DECIMAL(38,2)) AS due_90_up,
       CAST(greatest(coalesce(paid, 0) - coalesce(charged, 0), 0) AS DECIMAL(38,2)) AS credit
FROM renter r LEFT JOIN dues ON dues.customer_id = r.customer_id LEFT JOIN paid ON paid.customer_id = r.customer_id
LEFT JOIN total ON total.customer_id = r.customer_id
"""


def films_rented_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each film the five films that the same people rent most."""
    return affinity.films_rented_together(*_t(spark, tables_dir, "rental", "inventory"))


FILMS_RENTED_TOGETHER_SQL = f"""
WITH {_CUR},
rented AS (SELECT DISTINCT customer_id, film_id FROM cur JOIN inventory USING (inventory_id) WHERE customer_id <> {affinity.HOUSE_ACCOUNT}),
renters AS (SELECT film_id, count(*) AS n FROM rented GROUP BY 1),
pairs AS (SELECT a.film_id, b.film_id AS other_film_id, count(*) AS common
          FROM rented a JOIN rented b ON a.customer_id = b.customer_id AND a.film_id <> b.film_id GROUP BY ALL),
scored AS (SELECT p.*, common / (a.n + b.n - common) AS affinity
           FROM pairs p JOIN renters a ON a.film_id = p.film_id JOIN renters b ON b.film_id = other_film_id)
SELECT film_id, row_number() OVER (PARTITION BY film_id ORDER BY affinity DESC, other_film_id) AS place, other_film_id, common, affinity
FROM scored QUALIFY place <= 5
"""


def renter_value_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every renter scored from 1 to 5 by how recently, how often and for how much they rent."""
    return segments.value_segments(*_t(spark, tables_dir, "renter", "rental", "payment"))


RENTER_VALUE_SEGMENTS_SQL = f"""
WITH {_CUR}, {_PAY},
rents AS (SELECT customer_id, max(rental_date) AS latest, count(*) AS n FROM cur GROUP BY 1),
paid AS (SELECT customer_id, sum(amount) AS paid FROM pay GROUP BY 1),
vals AS (SELECT r.customer_id, coalesce(latest, '-infinity') AS recency, coalesce(n, 0) AS frequency, coalesce(paid, 0) AS money
         FROM renter r LEFT JOIN rents ON rents.customer_id = r.customer_id LEFT JOIN paid ON paid.customer_id = r.customer_id)
SELECT customer_id, 1 + 5 * (rank() OVER (ORDER BY recency) - 1) // count(*) OVER () AS recency,
       1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER () AS frequency,
       1 + 5 * (rank() OVER (ORDER BY money) - 1) // count(*) OVER () AS money
FROM vals
"""
