"""Driver churn and customer segmentation."""

from pyspark.sql import DataFrame, SparkSession

from hailyard.operators import churn, customers
from hailyard.queries.terms import COMPLETED_TRIPS_SQL, rounded_ratio_sql
from hailyard.sources.tables import TableFolder, load


def driver_monthly_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Count completed trips per driver and month."""
    return churn.driver_monthly_trips(TableFolder(spark, folder))


DRIVER_MONTHLY_TRIPS_SQL = f"""
SELECT driver_id, first_name || ' ' || last_name AS driver_name, strftime(start_ts, '%Y-%m') AS month, count(*) AS trips
FROM {COMPLETED_TRIPS_SQL} JOIN vehicles USING (vehicle_id) JOIN drivers USING (driver_id)
GROUP BY 1, 2, 3
"""


def churn_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Find drivers whose completed trips declined by more than 5% from the previous calendar month."""
    return churn.churn_risk(driver_monthly_trips(spark, folder))


CHURN_RISK_SQL = f"""
WITH monthly AS ({DRIVER_MONTHLY_TRIPS_SQL})
SELECT m.*, p.trips AS prev_trips, {rounded_ratio_sql("(m.trips - p.trips) * 100", "p.trips", 5, 2)} AS change_pct
FROM monthly m JOIN monthly p
  ON m.driver_id = p.driver_id AND (p.month || '-01')::DATE + INTERVAL 1 MONTH = (m.month || '-01')::DATE
WHERE m.trips * 100 < p.trips * 95
ORDER BY change_pct, m.driver_id, m.month
"""


def churn_risk_observed(spark: SparkSession, folder: str) -> DataFrame:
    """Find trip count declines of more than 5% from each driver's previous active month, skipping months with no trips."""
    return churn.churn_risk_observed(driver_monthly_trips(spark, folder))


CHURN_RISK_OBSERVED_SQL = f"""
SELECT *, (trips - prev_trips) * 100 / prev_trips AS change_pct
FROM (SELECT *, lag(trips) OVER (PARTITION BY driver_id ORDER BY month) AS prev_trips FROM ({DRIVER_MONTHLY_TRIPS_SQL}))
WHERE trips * 100 < prev_trips * 95
ORDER BY driver_id, month
"""


def at_risk_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full monthly trip history of each driver flagged as a churn risk."""
    return churn.at_risk_history(driver_monthly_trips(spark, folder))


AT_RISK_HISTORY_SQL = f"""
WITH falls AS ({CHURN_RISK_OBSERVED_SQL})
SELECT m.*, falls.prev_trips IS NOT NULL AS flagged, dense_rank() OVER (ORDER BY m.driver_id) <= 5 AS charted
FROM ({DRIVER_MONTHLY_TRIPS_SQL}) m LEFT JOIN falls USING (driver_id, month)
WHERE m.driver_id IN (SELECT driver_id FROM falls)
"""


def driver_dropouts(spark: SparkSession, folder: str) -> DataFrame:
    """Find drivers whose monthly trips declined by more than 20%, including to zero, and report the lost revenue."""
    return churn.driver_dropouts(TableFolder(spark, folder))


DRIVER_DROPOUTS_SQL = f"""
WITH monthly AS (
    SELECT driver_id, d.status, date_trunc('month', start_ts) AS first_day, count(*) AS trips,
           coalesce(sum(final_fare), 0) AS revenue
    FROM {COMPLETED_TRIPS_SQL} JOIN vehicles USING (vehicle_id) JOIN drivers d USING (driver_id)
    GROUP BY 1, 2, 3
)
SELECT p.driver_id, strftime(p.first_day + INTERVAL 1 MONTH, '%Y-%m') AS month, p.status AS driver_status,
       coalesce(m.trips, 0) AS trips, p.trips AS prev_trips, m.trips IS NULL AS stopped,
       (p.revenue - coalesce(m.revenue, 0))::DECIMAL(18,2) AS revenue_lost
FROM monthly p LEFT JOIN monthly m ON m.driver_id = p.driver_id AND m.first_day = p.first_day + INTERVAL 1 MONTH
WHERE p.first_day < (SELECT max(first_day) FROM monthly) AND coalesce(m.trips, 0) * 100 < p.trips * 80
"""


def customer_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's total spend on completed trips."""
    return customers.customer_spend(TableFolder(spark, folder))


CUSTOMER_SPEND_SQL = f"""
SELECT customer_id, first_name || ' ' || last_name AS customer_name, sum(final_fare)::DECIMAL(18,2) AS total_spend
FROM {COMPLETED_TRIPS_SQL} JOIN customers USING (customer_id)
GROUP BY 1, 2
"""


def vip_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 25% of customers by spend, with their rank."""
    return customers.vip_customers(TableFolder(spark, folder))


VIP_CUSTOMERS_SQL = f"""
WITH ranked AS (
    SELECT customer_id, sum(final_fare)::DECIMAL(18,2) AS total_spend, count(*) OVER () AS total_customers,
           row_number() OVER (ORDER BY sum(final_fare) DESC NULLS LAST, customer_id) AS spend_rank
    FROM {COMPLETED_TRIPS_SQL} GROUP BY customer_id
)
SELECT customer_id, first_name || ' ' || last_name AS customer_name, total_spend, spend_rank, total_customers,
       '{customers.TOP_SEGMENT}' AS segment
FROM ranked JOIN customers USING (customer_id)
WHERE spend_rank * 4 <= total_customers
ORDER BY spend_rank
"""


def spend_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Assign a value-based spend quartile to each customer with completed trips."""
    return customers.spend_quartiles(customer_spend(spark, folder))


# Each quartile boundary is interpolated between two adjacent spend values, so using the lower one gives the same buckets.
SPEND_QUARTILES_SQL = f"""
WITH spend AS ({CUSTOMER_SPEND_SQL}), placed AS (
    SELECT total_spend AS edge, row_number() OVER (ORDER BY total_spend) - 1 AS place, count(*) OVER () - 1 AS last
    FROM spend WHERE total_spend IS NOT NULL
), edges AS (
    SELECT edge FROM (SELECT *, unnest([1, 2, 3]) AS fourths FROM placed) WHERE place = last * fourths // 4
), labelled AS (
    SELECT *, CASE WHEN total_spend IS NOT NULL
                   THEN 4 - (SELECT count(*) FROM edges WHERE edge < total_spend) END::INT AS quartile
    FROM spend
)
SELECT *, coalesce(quartile = 1, false) AS is_vip FROM labelled
"""


def quartile_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer count, customer share, mean spend and spend range of each quartile."""
    return customers.quartile_summary(
        customers.spend_quartiles(customer_spend(spark, folder).drop("customer_name"))
    )


QUARTILE_SUMMARY_SQL = f"""
WITH sizes AS (
    SELECT quartile::INT AS quartile, count(total_spend) AS customers, sum(count(total_spend)) OVER () AS everyone,
           avg(total_spend) AS avg_spend, min(total_spend) AS min_spend, max(total_spend) AS max_spend
    FROM range(1, 5) q(quartile) LEFT JOIN ({SPEND_QUARTILES_SQL}) USING (quartile)
    GROUP BY 1
)
SELECT quartile, customers, {rounded_ratio_sql("customers * 100", "everyone", 4, 1)} AS share_pct, avg_spend, min_spend, max_spend
FROM sizes
"""


def approx_spend_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the approximate spend quartile boundaries that separate the loyalty tiers."""
    return customers.approx_spend_quartiles(customer_spend(spark, folder))


def customer_rfm(spark: SparkSession, folder: str) -> DataFrame:
    """Score customers by recency, frequency and monetary value (RFM)."""
    return customers.customer_rfm(TableFolder(spark, folder))


CUSTOMER_RFM_SQL = f"""
WITH riders AS (
    SELECT customer_id, (max(max(start_ts)::DATE) OVER () - max(start_ts)::DATE)::INT AS recency_days,
           count(*) AS frequency, coalesce(sum(final_fare), 0)::DECIMAL(18,2) AS monetary
    FROM {COMPLETED_TRIPS_SQL} JOIN customers USING (customer_id) GROUP BY customer_id
)
SELECT *,
       (1 + 4 * (rank() OVER (ORDER BY recency_days) - 1) // count(*) OVER ())::INT AS r_quartile,
       (1 + 4 * (rank() OVER (ORDER BY frequency DESC) - 1) // count(*) OVER ())::INT AS f_quartile,
       (1 + 4 * (rank() OVER (ORDER BY monetary DESC) - 1) // count(*) OVER ())::INT AS m_quartile
FROM riders
"""


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's trip sequence, with cumulative spend and the time since the previous trip."""
    return customers.customer_history(load(spark, folder, "trips"))


CUSTOMER_HISTORY_SQL = """
SELECT trip_id, customer_id, start_ts, row_number() OVER history AS trip_number,
       date_sub('second', lag(start_ts) OVER history, start_ts) AS seconds_since_previous,
       coalesce(sum(final_fare) FILTER (status = 'completed') OVER history, 0)::DECIMAL(18,2) AS spend_to_date
FROM trips WINDOW history AS (PARTITION BY customer_id ORDER BY start_ts, trip_id)
"""
