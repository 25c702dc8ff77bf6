"""What promotions brought: actual sales on their days against the plan for the same days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.current import current_detail
from tillroll.operators.estimates import plan_for_rows
from tillroll.operators.planning import GRID_KEY, PLAN_SALES_SQL
from tillroll.operators.promotions import join_promotions
from tillroll.schemas import MONEY
from tillroll.sources.tables import read_table


def promoted_rows(detail: DataFrame, promotions: DataFrame) -> DataFrame:
    """Detail rows on promotion days, each with the one promotion that it counts for."""
    facts = detail.select(*GRID_KEY, "gross_sales", "discount_amount")
    return join_promotions(facts, promotions).where("promo_id is not null")


def promotion_results(promoted: DataFrame, plan: DataFrame) -> DataFrame:
    """One row per promotion: its sales, discounts and plan, and the planned and the measured lift.

    The plan contains the promotion's own lift. So the measured lift is that lift, times actual over planned sales;
    it is null where nothing was planned. Rows without a plan count nowhere.
    """
    planned = plan.select(*GRID_KEY, F.col("gross_sales").alias("planned"))
    money = lambda column: F.sum(column).cast(MONEY)
    totals = promoted.join(planned, GRID_KEY).groupBy("promo_id", F.col("lift_factor").alias("planned_lift")).agg(
        F.count("*").alias("sales_rows"), money("gross_sales").alias("actual_gross"),
        money("discount_amount").alias("discount_given"), money("planned").alias("planned_gross"))
    lift = F.try_divide(F.col("planned_lift").cast("double") * F.col("actual_gross").cast("double"), F.col("planned_gross").cast("double"))
    return totals.select("promo_id", "sales_rows", "actual_gross", "discount_given", "planned_gross", "planned_lift", lift.alias("measured_lift"))


def run_promotion_results(spark: SparkSession, root: str) -> DataFrame:
    """The results of all stored promotions."""
    promotions = read_table(spark, root, "promotions")
    promoted = promoted_rows(current_detail(read_table(spark, root, "department_sales")), promotions)
    masters = [read_table(spark, root, name) for name in ("stores", "departments", "plan_factors")]
    return promotion_results(promoted, plan_for_rows(promoted, *masters, promotions))


# Reference SQL (DuckDB) for the job above, over views named as the tables.
PROMOTION_RESULTS_SQL = """
WITH cur AS (SELECT DISTINCT ON (date_key, store_id, department_id) * FROM department_sales
             ORDER BY date_key, store_id, department_id, loaded_at DESC),
plan AS (""" + PLAN_SALES_SQL + """),
won AS (SELECT cur.date_key, cur.store_id, cur.department_id, min(p.promo_id) AS promo_id
        FROM cur JOIN promotions p ON p.department_id = cur.department_id AND p.start_date <= p.end_date
             AND p.discount_pct IS NOT NULL AND cur.date_key BETWEEN p.start_date AND p.end_date GROUP BY ALL)
SELECT promo_id, count(*) AS sales_rows, CAST(sum(cur.gross_sales) AS DECIMAL(18,2)) AS actual_gross,
       CAST(sum(cur.discount_amount) AS DECIMAL(18,2)) AS discount_given,
       CAST(sum(plan.gross_sales) AS DECIMAL(18,2)) AS planned_gross, lift_factor AS planned_lift,
       CASE WHEN planned_gross <> 0
            THEN CAST(lift_factor AS DOUBLE) * CAST(actual_gross AS DOUBLE) / CAST(planned_gross AS DOUBLE) END AS measured_lift
FROM won JOIN cur USING (date_key, store_id, department_id) JOIN plan USING (date_key, store_id, department_id)
JOIN promotions USING (promo_id) GROUP BY promo_id, lift_factor
"""
