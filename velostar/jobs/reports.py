"""Report jobs over the full build of the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velostar.jobs.models import (
    STAR_CTES,
    STG_BIKES_SQL,
    STG_DATES_SQL,
    STG_PAYMENTS_SQL,
    STG_RIDES_SQL,
    star,
)
from velostar.plans import reports


def revenue_by_zone_bike(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = star(spark, raw_dir)
    return reports.revenue_by_zone_bike(s.rides, s.completed_payments, s.dim_station,
                                        s.fits("stations"))


def net_revenue_by_month_method(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.net_revenue_by_month_method(star(spark, raw_dir).completed_payments)


def payment_status_rates(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.payment_status_rates(star(spark, raw_dir).payments)


def promo_effectiveness(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = star(spark, raw_dir)
    return reports.promo_effectiveness(s.rides, s.completed_payments)


def member_vs_casual_usage(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = star(spark, raw_dir)
    return reports.member_vs_casual_usage(s.rides, s.stg_users)


def user_lifetime_value(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = star(spark, raw_dir)
    return reports.user_lifetime_value(s.rides, s.completed_payments)


def discount_breakdown_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.discount_breakdown_by_month(star(spark, raw_dir).completed_payments)


def weekend_weekday_usage(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = star(spark, raw_dir)
    return reports.weekend_weekday_usage(s.rides, s.dim_date, s.fits("dates"))


def daily_ride_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.daily_ride_summary(star(spark, raw_dir).rides)


def hourly_demand_by_station(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.hourly_demand_by_station(star(spark, raw_dir).rides)


def station_flow_matrix(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.station_flow_matrix(star(spark, raw_dir).rides)


def top_start_stations(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = star(spark, raw_dir)
    return reports.top_start_stations(s.rides, s.dim_station, small=s.fits("stations"))


def rides_by_weather(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = star(spark, raw_dir)
    return reports.rides_by_weather(s.rides, s.dim_weather, s.fits("weather"))


def round_trip_share_by_station(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.round_trip_share_by_station(star(spark, raw_dir).rides)


def monthly_active_riders(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.monthly_active_riders(star(spark, raw_dir).rides)


def rider_cohort_retention(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.rider_cohort_retention(star(spark, raw_dir).rides)


def station_net_flow_daily(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.station_net_flow_daily(star(spark, raw_dir).rides)


def rolling_7day_rides_by_zone(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = star(spark, raw_dir)
    return reports.rolling_7day_rides_by_zone(s.rides, s.dim_station, s.fits("stations"))


def busiest_hour_per_station(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.busiest_hour_per_station(star(spark, raw_dir).rides)


def rider_ride_sequence(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.rider_ride_sequence(star(spark, raw_dir).rides)


def rides_outside_calendar(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = star(spark, raw_dir)
    return reports.rides_outside_calendar(s.stg_rides, s.stg_dates, s.fits("dates"))


def price_breakdown_consistency(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.price_breakdown_consistency(star(spark, raw_dir).stg_payments)


def ride_length_median_by_bike(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.ride_length_median_by_bike(star(spark, raw_dir).rides)


def approx_ride_length_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.approx_ride_length_quantiles(star(spark, raw_dir).rides)


def approx_distinct_riders_by_day(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.approx_distinct_riders_by_day(star(spark, raw_dir).rides)


def stratified_ride_sample(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.stratified_ride_sample(star(spark, raw_dir).rides)


# The same results stated as SQL over the raw tables, for checking on another
# engine.
REVENUE_BY_ZONE_BIKE_SQL = f"""
WITH {STAR_CTES},
rev AS (SELECT ride_id, sum(net_price_usd) AS ride_net FROM paid GROUP BY ride_id),
zones AS (SELECT DISTINCT station_id, zone_name FROM dim_station)
SELECT z.zone_name, r.bike_type_id, count(*) AS rides,
       CAST(coalesce(sum(rev.ride_net), 0) AS DECIMAL(28,2)) AS net_revenue
FROM rides_d r LEFT JOIN zones z ON r.start_station_id = z.station_id
LEFT JOIN rev ON r.ride_id = rev.ride_id
GROUP BY z.zone_name, r.bike_type_id
"""

NET_REVENUE_BY_MONTH_METHOD_SQL = f"""
WITH {STAR_CTES}
SELECT CAST(date_trunc('month', payment_date) AS DATE) AS month, payment_method,
       count(*) AS payments, CAST(sum(net_price_usd) AS DECIMAL(28,2)) AS net_revenue
FROM paid GROUP BY ALL
"""

PAYMENT_STATUS_RATES_SQL = f"""
WITH {STAR_CTES}
SELECT CAST(date_trunc('month', payment_date) AS DATE) AS month, count(*) AS attempts,
       count(*) FILTER (WHERE payment_status = 'COMPLETED') AS completed,
       count(*) FILTER (WHERE payment_status = 'PENDING') AS pending,
       count(*) FILTER (WHERE payment_status = 'FAILED') AS failed,
       (count(*) FILTER (WHERE payment_status = 'FAILED'))::DOUBLE / count(*) AS failed_share
FROM payments_d GROUP BY ALL
"""

PROMO_EFFECTIVENESS_SQL = f"""
WITH {STAR_CTES},
rev AS (SELECT ride_id, sum(net_price_usd) AS ride_net, sum(promo_discount_usd) AS ride_promo
        FROM paid GROUP BY ride_id)
SELECT r.promo_code, count(*) AS rides, avg(r.ride_length_mins) AS avg_ride_mins,
       CAST(coalesce(sum(rev.ride_net), 0) AS DECIMAL(28,2)) AS net_revenue,
       CAST(coalesce(sum(rev.ride_promo), 0) AS DECIMAL(28,2)) AS promo_discount
FROM rides_d r LEFT JOIN rev ON r.ride_id = rev.ride_id GROUP BY r.promo_code
"""

MEMBER_VS_CASUAL_USAGE_SQL = f"""
WITH {STAR_CTES},
types AS (SELECT DISTINCT user_id, member_type FROM stg_users)
SELECT t.member_type, count(*) AS rides, count(DISTINCT r.user_id) AS riders,
       avg(r.ride_length_mins) AS avg_ride_mins,
       CAST(sum(r.distance_km) AS DECIMAL(28,2)) AS total_km
FROM rides_d r LEFT JOIN types t ON r.user_id = t.user_id GROUP BY t.member_type
"""

USER_LIFETIME_VALUE_SQL = f"""
WITH {STAR_CTES},
rev AS (SELECT ride_id, sum(net_price_usd) AS ride_net FROM paid GROUP BY ride_id)
SELECT r.user_id, count(*) AS rides, min(r.started_at) AS first_ride_at,
       max(r.started_at) AS last_ride_at, CAST(sum(r.ride_length_mins) AS BIGINT) AS total_mins,
       CAST(coalesce(sum(rev.ride_net), 0) AS DECIMAL(28,2)) AS net_revenue
FROM rides_d r LEFT JOIN rev ON r.ride_id = rev.ride_id
WHERE r.user_id IS NOT NULL GROUP BY r.user_id
"""

DISCOUNT_BREAKDOWN_BY_MONTH_SQL = f"""
WITH {STAR_CTES}
SELECT CAST(date_trunc('month', payment_date) AS DATE) AS month,
       CAST(sum(gross_price_usd) AS DECIMAL(28,2)) AS gross,
       CAST(sum(promo_discount_usd) AS DECIMAL(28,2)) AS promo_discount,
       CAST(sum(plan_discount_usd) AS DECIMAL(28,2)) AS plan_discount,
       CAST(sum(total_discount_usd) AS DECIMAL(28,2)) AS total_discount,
       CAST(sum(net_price_usd) AS DECIMAL(28,2)) AS net
FROM paid GROUP BY ALL
"""

WEEKEND_WEEKDAY_USAGE_SQL = f"""
WITH {STAR_CTES}
SELECT d.is_weekend, count(*) AS rides, count(DISTINCT r.start_date) AS days,
       avg(r.ride_length_mins) AS avg_ride_mins
FROM rides_d r LEFT JOIN dim_date d ON r.start_date = d.date_id GROUP BY d.is_weekend
"""

DAILY_RIDE_SUMMARY_SQL = f"""
WITH {STAR_CTES}
SELECT start_date, count(*) AS rides, count(DISTINCT user_id) AS riders,
       CAST(sum(ride_length_mins) AS BIGINT) AS total_mins, avg(ride_length_mins) AS avg_ride_mins
FROM rides_d GROUP BY start_date
"""

HOURLY_DEMAND_BY_STATION_SQL = f"""
WITH {STAR_CTES}
SELECT start_station_id, start_hour, count(*) AS rides FROM rides_d GROUP BY ALL
"""

STATION_FLOW_MATRIX_SQL = f"""
WITH {STAR_CTES}
SELECT start_station_id, end_station_id, count(*) AS rides, avg(ride_length_mins) AS avg_ride_mins
FROM rides_d WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL GROUP BY ALL
"""

TOP_START_STATIONS_SQL = f"""
WITH {STAR_CTES},
c AS (SELECT start_station_id AS station_id, count(*) AS rides FROM rides_d
      WHERE start_station_id IS NOT NULL GROUP BY 1),
names AS (SELECT DISTINCT station_id, station_name FROM dim_station),
ranked AS (SELECT CAST(row_number() OVER (ORDER BY rides DESC, station_id) AS BIGINT) AS rank,
                  station_id, rides FROM c)
SELECT r.rank, r.station_id, n.station_name, r.rides
FROM ranked r LEFT JOIN names n ON r.station_id = n.station_id WHERE r.rank <= 20
"""

RIDES_BY_WEATHER_SQL = f"""
WITH {STAR_CTES}
SELECT w.temp_category, count(*) AS rides, avg(r.ride_length_mins) AS avg_ride_mins
FROM rides_d r LEFT JOIN dim_weather w ON r.weather_id = w.weather_id GROUP BY w.temp_category
"""

ROUND_TRIP_SHARE_BY_STATION_SQL = f"""
WITH {STAR_CTES}
SELECT start_station_id, count(*) AS rides, count(*) FILTER (WHERE is_round_trip) AS round_trips,
       (count(*) FILTER (WHERE is_round_trip))::DOUBLE / count(*) AS share
FROM rides_d WHERE start_station_id IS NOT NULL GROUP BY ALL
"""

MONTHLY_ACTIVE_RIDERS_SQL = f"""
WITH {STAR_CTES}
SELECT CAST(date_trunc('month', started_at) AS DATE) AS month,
       count(DISTINCT user_id) AS riders, count(*) AS rides
FROM rides_d GROUP BY ALL
"""

RIDER_COHORT_RETENTION_SQL = f"""
WITH {STAR_CTES},
act AS (SELECT DISTINCT user_id, CAST(date_trunc('month', started_at) AS DATE) AS month
        FROM rides_d WHERE user_id IS NOT NULL),
coh AS (SELECT user_id, min(month) AS cohort_month FROM act GROUP BY user_id)
SELECT c.cohort_month,
       CAST(date_diff('month', c.cohort_month, a.month) AS BIGINT) AS months_since,
       count(*) AS riders
FROM act a JOIN coh c USING (user_id) GROUP BY ALL
"""

STATION_NET_FLOW_DAILY_SQL = f"""
WITH {STAR_CTES},
ev AS (SELECT start_station_id AS station_id, start_date AS day, 1 AS dep, 0 AS arr
       FROM rides_d WHERE start_station_id IS NOT NULL
       UNION ALL
       SELECT end_station_id, CAST(ended_at AS DATE), 0, 1
       FROM rides_d WHERE end_station_id IS NOT NULL AND ended_at IS NOT NULL)
SELECT station_id, day, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals,
       CAST(sum(arr) - sum(dep) AS BIGINT) AS net_flow
FROM ev GROUP BY ALL
"""

ROLLING_7DAY_RIDES_BY_ZONE_SQL = f"""
WITH {STAR_CTES},
zones AS (SELECT DISTINCT station_id, zone_name FROM dim_station),
daily AS (SELECT z.zone_name, r.start_date, count(*) AS rides
          FROM rides_d r LEFT JOIN zones z ON r.start_station_id = z.station_id
          WHERE r.start_date IS NOT NULL GROUP BY ALL)
SELECT a.zone_name, a.start_date, a.rides, CAST(sum(b.rides) AS BIGINT) AS rides_7d
FROM daily a JOIN daily b ON a.zone_name IS NOT DISTINCT FROM b.zone_name
 AND b.start_date BETWEEN a.start_date - INTERVAL 6 DAY AND a.start_date
GROUP BY a.zone_name, a.start_date, a.rides
"""

BUSIEST_HOUR_PER_STATION_SQL = f"""
WITH {STAR_CTES},
h AS (SELECT start_station_id, start_hour, count(*) AS n FROM rides_d
      WHERE start_station_id IS NOT NULL AND start_hour IS NOT NULL GROUP BY ALL)
SELECT start_station_id, arg_max(start_hour, n * 100 - start_hour) AS busiest_hour,
       max(n) AS rides_in_hour, CAST(sum(n) AS BIGINT) AS rides_total
FROM h GROUP BY start_station_id
"""

RIDER_RIDE_SEQUENCE_SQL = f"""
WITH {STAR_CTES},
s AS (SELECT user_id, ride_id, started_at,
             row_number() OVER (PARTITION BY user_id ORDER BY started_at, ride_id) AS ride_number,
             lag(started_at) OVER (PARTITION BY user_id ORDER BY started_at, ride_id) AS prev
      FROM rides_d WHERE user_id IS NOT NULL)
SELECT user_id, ride_id, started_at, CAST(ride_number AS BIGINT) AS ride_number,
       CAST(floor(date_diff('second', prev, started_at) / 60) AS BIGINT) AS mins_since_previous
FROM s
"""

RIDES_OUTSIDE_CALENDAR_SQL = f"""
WITH r AS ({STG_RIDES_SQL}), d AS ({STG_DATES_SQL})
SELECT start_date, count(*) AS rides FROM r
WHERE start_date IS NOT NULL AND start_date NOT IN (SELECT date_id FROM d)
GROUP BY start_date
"""

PRICE_BREAKDOWN_CONSISTENCY_SQL = f"""
WITH p AS ({STG_PAYMENTS_SQL}),
d AS (SELECT 'net' AS rule,
             CAST(gross_price_usd - total_discount_usd - net_price_usd AS DECIMAL(18,2)) AS difference
      FROM p
      UNION ALL
      SELECT 'discount',
             CAST(promo_discount_usd + plan_discount_usd - total_discount_usd AS DECIMAL(18,2))
      FROM p)
SELECT rule, difference, count(*) AS rows FROM d GROUP BY ALL
"""

RIDE_LENGTH_MEDIAN_BY_BIKE_SQL = f"""
WITH {STAR_CTES},
v AS (SELECT bike_type_id, ride_length_mins,
             row_number() OVER (PARTITION BY bike_type_id ORDER BY ride_length_mins) AS rn,
             count(*) OVER (PARTITION BY bike_type_id) AS n
      FROM rides_d WHERE ride_length_mins IS NOT NULL)
SELECT bike_type_id, max(n) AS rides,
       max(CASE WHEN rn = CAST(ceil(n / 2.0) AS BIGINT) THEN ride_length_mins END) AS median_mins,
       min(ride_length_mins) AS min_mins, max(ride_length_mins) AS max_mins
FROM v GROUP BY bike_type_id
"""


def station_rebalancing_need(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Average net bikes leaving each station per hour of day (positive: needs bikes)."""
    return reports.station_rebalancing_need(star(spark, raw_dir).rides)


def payment_retry_chains(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rides whose payment failed at least once, with the attempts and how they ended."""
    return reports.payment_retry_chains(star(spark, raw_dir).payments)


STATION_REBALANCING_NEED_SQL = f"""
WITH {STAR_CTES},
moves AS (SELECT start_station_id AS station_id, start_hour AS hour, start_date AS day, 1 AS dep, 0 AS arr
          FROM rides_d WHERE start_station_id IS NOT NULL AND start_hour IS NOT NULL
          UNION ALL
          SELECT end_station_id, hour(ended_at), CAST(ended_at AS DATE), 0, 1
          FROM rides_d WHERE end_station_id IS NOT NULL AND ended_at IS NOT NULL),
days AS (SELECT station_id, count(DISTINCT day) AS active_days FROM moves GROUP BY 1)
SELECT m.station_id, m.hour, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals,
       d.active_days, (sum(dep) - sum(arr)) / d.active_days AS net_outflow_per_day
FROM moves m JOIN days d USING (station_id) GROUP BY m.station_id, m.hour, d.active_days
"""

PAYMENT_RETRY_CHAINS_SQL = f"""
WITH {STAR_CTES},
ranked AS (SELECT *, CASE payment_status WHEN 'COMPLETED' THEN 3 WHEN 'PENDING' THEN 2
                      WHEN 'FAILED' THEN 1 ELSE 0 END AS r FROM payments_d)
SELECT ride_id, count(*) AS attempts, count(*) FILTER (WHERE payment_status = 'FAILED') AS failed_attempts,
       min(payment_date) AS first_attempt_date,
       min(payment_date) FILTER (WHERE payment_status = 'COMPLETED') AS paid_date,
       arg_max(payment_status, (epoch(payment_date)::BIGINT * 10 + r)) AS final_status
FROM ranked GROUP BY ride_id
HAVING count(*) FILTER (WHERE payment_status = 'FAILED') > 0
"""


def enriched_rides_wide(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each distinct ride with its bike, stations, zone, weather, calendar and rider attributes."""
    s = star(spark, raw_dir)
    small = {t: s.fits(t) for t in ("bikes", "stations", "weather", "dates")}
    return reports.enriched_rides_wide(s.rides, s.dim_bike, s.dim_station, s.dim_weather,
                                       s.dim_date, s.stg_users, small)


ENRICHED_RIDES_WIDE_SQL = f"""
WITH {STAR_CTES},
bikes AS ({STG_BIKES_SQL}),
names AS (SELECT DISTINCT station_id, station_name, zone_name FROM dim_station),
members AS (SELECT DISTINCT user_id, member_type FROM stg_users)
SELECT r.ride_id, r.started_at, r.ride_length_mins, b.bike_type_name, b.is_electric,
       s.station_name AS start_station_name, s.zone_name AS start_zone_name,
       e.station_name AS end_station_name, w.temp_category, d.is_weekend, m.member_type
FROM rides_d r
LEFT JOIN bikes b ON r.bike_type_id = b.bike_type_id
LEFT JOIN names s ON r.start_station_id = s.station_id
LEFT JOIN names e ON r.end_station_id = e.station_id
LEFT JOIN dim_weather w ON r.weather_id = w.weather_id
LEFT JOIN dim_date d ON r.start_date = d.date_id
LEFT JOIN members m ON r.user_id = m.user_id
"""


def promo_uplift_by_zone(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per start zone and month: rides and completed revenue with and without a promotion."""
    s = star(spark, raw_dir)
    return reports.promo_uplift_by_zone(s.rides, s.completed_payments, s.dim_station,
                                        s.fits("stations"))


PROMO_UPLIFT_BY_ZONE_SQL = f"""
WITH {STAR_CTES},
rev AS (SELECT ride_id, sum(net_price_usd) AS ride_net FROM paid GROUP BY ride_id),
zones AS (SELECT DISTINCT station_id, zone_name FROM dim_station),
r AS (SELECT z.zone_name, CAST(date_trunc('month', d.start_date) AS DATE) AS month,
             d.promo_code IS NOT NULL AS promo, coalesce(rev.ride_net, 0) AS net
      FROM rides_d d LEFT JOIN zones z ON d.start_station_id = z.station_id
      LEFT JOIN rev ON d.ride_id = rev.ride_id WHERE d.start_date IS NOT NULL)
SELECT zone_name, month, count(*) FILTER (WHERE promo) AS promo_rides,
       count(*) FILTER (WHERE NOT promo) AS plain_rides,
       CAST(sum(CASE WHEN promo THEN net ELSE 0 END) AS DECIMAL(28,2)) AS promo_net_revenue,
       CAST(sum(CASE WHEN NOT promo THEN net ELSE 0 END) AS DECIMAL(28,2)) AS plain_net_revenue,
       (count(*) FILTER (WHERE promo))::DOUBLE / count(*) AS promo_share
FROM r GROUP BY zone_name, month
"""


def peak_bikes_in_use(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.peak_bikes_in_use(star(spark, raw_dir).rides)


PEAK_BIKES_IN_USE_SQL = f"""
WITH {STAR_CTES},
r AS (SELECT bike_type_id AS kind, started_at AS s, ended_at AS e FROM rides_d WHERE ended_at > started_at),
d AS (SELECT kind, s, CAST(unnest(generate_series(date_trunc('day', s),
             date_trunc('day', e - INTERVAL 1 MICROSECOND), INTERVAL 1 DAY)) AS TIMESTAMP) AS day FROM r),
m AS (SELECT DISTINCT kind, day, greatest(s, day) AS moment FROM d),
n AS (SELECT m.kind, day, moment, count(*) AS bikes FROM m JOIN r
      ON m.kind IS NOT DISTINCT FROM r.kind AND r.s <= m.moment AND r.e > m.moment GROUP BY ALL)
SELECT CAST(day AS DATE) AS ride_date, kind AS bike_type_id, bikes AS peak_bikes, moment AS peak_at FROM n
QUALIFY row_number() OVER (PARTITION BY kind, day ORDER BY bikes DESC, moment) = 1
"""
