"""Revenue reports computed directly from the OLTP mirror, without persisting the star schema."""

from pyspark.sql import DataFrame, SparkSession

from dimlake.plans import revenue
from dimlake.plans.dimensions import FIRST_DAY, LAST_DAY, dim_product
from dimlake.plans.mirror import Mirror
from dimlake.plans.star import order_totals, sale_lines
from dimlake.queries.common_sql import IN_CALENDAR, SALES
from dimlake.workspace import materialize

_MONTHLY_REVENUE_CTES = f"""{SALES}, monthly AS (
    SELECT order_year, order_month, r_name AS region, c_mktsegment AS segment,
           sum(net)::DECIMAL(28,4) AS net_revenue
    FROM sales WHERE {IN_CALENDAR} GROUP BY ALL
)"""


def executive_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net revenue grouped and sorted by year, month, region and segment."""
    sales = order_totals(Mirror.read(spark, data_dir))
    return revenue.dashboard_view(revenue.monthly_revenue(sales))


EXECUTIVE_DASHBOARD_SQL = (
    f"WITH {_MONTHLY_REVENUE_CTES} SELECT * FROM monthly ORDER BY ALL"
)


def revenue_drill_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue by region, nation and segment, with subtotals and a grand total."""
    return revenue.drill_down(order_totals(Mirror.read(spark, data_dir)))


REVENUE_DRILL_DOWN_SQL = f"""
WITH {SALES}
SELECT (3 - grouping(r_name) - grouping(n_name) - grouping(c_mktsegment))::INT AS depth,
       r_name AS region, n_name AS nation, c_mktsegment AS segment,
       sum(net)::DECIMAL(28,4) AS net_revenue, count(*) AS line_count,
       count(DISTINCT l_orderkey) AS order_count
FROM sales GROUP BY ROLLUP (r_name, n_name, c_mktsegment) HAVING count(*) > 0"""


def revenue_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly revenue per region and segment with the same month a year earlier."""
    return revenue.year_over_year(order_totals(Mirror.read(spark, data_dir)))


REVENUE_YEAR_OVER_YEAR_SQL = f"""
WITH {_MONTHLY_REVENUE_CTES}
SELECT m.*, p.net_revenue AS previous_revenue,
       (m.net_revenue - p.net_revenue)::DECIMAL(28,4) AS revenue_change,
       100 * revenue_change::DOUBLE / nullif(p.net_revenue, 0)::DOUBLE AS change_pct
FROM monthly m
LEFT JOIN (SELECT * REPLACE (order_year + 1 AS order_year) FROM monthly) p
USING (order_year, order_month, region, segment)"""


def top_products_per_region(
    spark: SparkSession, data_dir: str, n: int = 10
) -> DataFrame:
    """Return the top ``n`` products by net revenue for each year and region."""
    mirror = Mirror.read(spark, data_dir)
    return revenue.top_products(sale_lines(mirror), dim_product(mirror.product), n)


TOP_PRODUCTS_PER_REGION_SQL = f"""
WITH {SALES}
SELECT order_year, r_name AS region,
       (row_number() OVER (PARTITION BY order_year, r_name ORDER BY sum(net) DESC, p_partkey))::INT
           AS place,
       p_partkey AS product_sk, p_name AS product_name, p_brand AS brand,
       sum(net)::DECIMAL(28,4) AS net_revenue, count(*) AS line_count
FROM sales JOIN oltp_product ON p_partkey = l_partkey
WHERE {IN_CALENDAR} GROUP BY order_year, r_name, p_partkey, p_name, p_brand
QUALIFY place <= 10"""


def revenue_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the calendar's final year from each series' prior trend, and include the actuals."""
    monthly = revenue.monthly_revenue(order_totals(Mirror.read(spark, data_dir)))
    return revenue.trend_forecast(
        materialize(monthly, "monthly"), FIRST_DAY.year, LAST_DAY.year
    )


REVENUE_TREND_FORECAST_SQL = f"""
WITH {_MONTHLY_REVENUE_CTES}, filled AS (
    SELECT region, segment, x, coalesce(net_revenue, 0) AS y
    FROM (SELECT *, unnest(range(84)) AS x
          FROM (SELECT DISTINCT region, segment FROM monthly WHERE order_year < 1998))
    LEFT JOIN (SELECT *, (order_year - 1992) * 12 + order_month - 1 AS x FROM monthly)
    USING (region, segment, x)
), fitted AS (
    SELECT region, segment, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
    FROM filled WHERE x < 72 GROUP BY ALL
)
SELECT region, segment, (x - 71)::INT AS order_month, slope AS monthly_slope,
       intercept + slope * x AS forecast_revenue, y::DECIMAL(28,4) AS actual_revenue
FROM filled JOIN fitted USING (region, segment) WHERE x >= 72"""
