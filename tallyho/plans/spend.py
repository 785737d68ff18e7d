"""Customer spend: totals (rounded after or before summing), top spenders,
spend per age and purchase amount quantiles.

Amounts are doubles; totals are formed as exact decimals and rounded half
up, so results do not depend on summation order or binary rounding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.functions.numeric import as_money, round_half_up
from tallyho.operators.aggregate import total_by
from tallyho.operators.pairs import pair_moments, rating_cells, tasks_for
from tallyho.operators.ranking import top_k
from tallyho.sources.tables import read_table

CUSTOMER_SPEND_TOTAL_SQL = """
SELECT customer_id, CAST(round(sum(CAST(amount AS DECIMAL(28, 8))), 2) AS DOUBLE) AS total
FROM purchases GROUP BY customer_id ORDER BY total DESC NULLS LAST, customer_id
"""


def customer_totals(purchases: DataFrame) -> DataFrame:
    """``customer_id, total``: exact sum per customer, rounded half up to cents."""
    return total_by(purchases, "customer_id", "amount", scale=2)


def customer_spend_total(spark: SparkSession, tables: str) -> DataFrame:
    """Total per customer rounded after summing, largest first, ties by id."""
    totals = customer_totals(read_table(spark, tables, "purchases"))
    return totals.orderBy(F.desc_nulls_last("total"), "customer_id")


CUSTOMER_SPEND_ROUND_EACH_SQL = """
SELECT customer_id, CAST(sum(round(CAST(amount AS DECIMAL(28, 8)), 2)) AS DOUBLE) AS total
FROM purchases GROUP BY customer_id
"""


def customer_spend_round_each(spark: SparkSession, tables: str) -> DataFrame:
    """Total per customer of amounts each rounded half up to cents first."""
    return total_by(read_table(spark, tables, "purchases"), "customer_id", "amount", scale=2, round_each=True)


TOP_SPENDERS_SQL = """
WITH t AS (SELECT customer_id, CAST(round(sum(CAST(amount AS DECIMAL(28, 8))), 2) AS DOUBLE) AS total
           FROM purchases GROUP BY customer_id HAVING total IS NOT NULL
           ORDER BY total DESC, customer_id LIMIT 20)
SELECT CAST(row_number() OVER (ORDER BY total DESC, customer_id) AS INT) AS rank, customer_id, total
FROM t ORDER BY rank
"""


def top_spenders(spark: SparkSession, tables: str, k: int = 20) -> DataFrame:
    """The ``k`` customers with the largest totals, ranked 1..k."""
    totals = customer_totals(read_table(spark, tables, "purchases")).where(F.col("total").isNotNull())
    best = top_k(totals, [F.desc("total"), F.asc("customer_id")], k)
    return best.select("rank", "customer_id", "total").orderBy("rank")


SPEND_BY_AGE_SQL = """
SELECT p.age, CAST(round(sum(CAST(u.amount AS DECIMAL(28, 8))), 2) AS DOUBLE) AS total,
       count(DISTINCT u.customer_id) AS customers
FROM purchases u JOIN people p ON u.customer_id = p.person_id
GROUP BY p.age
"""


def spend_by_age(spark: SparkSession, tables: str) -> DataFrame:
    """Spend and buying customers per age.

    Purchases are first reduced to one exact total per customer (partial
    aggregation absorbs the reseller account's many rows), so the join with
    people moves one row per customer.
    """
    purchases = read_table(spark, tables, "purchases")
    per_customer = purchases.groupBy("customer_id").agg(F.sum(as_money("amount")).alias("spent"))
    people = read_table(spark, tables, "people").select(F.col("person_id").alias("customer_id"), "age")
    joined = per_customer.join(people, "customer_id")
    return joined.groupBy("age").agg(
        round_half_up(F.sum("spent"), 2).alias("total"),
        F.count(F.lit(1)).alias("customers"),
    )


def purchase_amount_quantiles_approx(spark: SparkSession, tables: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of non-null amounts.

    Each value is an amount from the input whose rank is within
    ``count / accuracy`` of the exact rank; the sketches merge across tasks.
    """
    purchases = read_table(spark, tables, "purchases").where(F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return purchases.agg(q.alias("q")).select(
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


# --- customer_refunds -------------------------------------------------------------------------

CUSTOMER_REFUNDS_SQL = """
SELECT customer_id, count(*) AS refunds,
       CAST(round(sum(CAST(amount AS DECIMAL(28, 8))), 2) AS DOUBLE) AS refunded,
       CAST(round(sum(CAST(amount AS DECIMAL(28, 8))) / (SELECT sum(CAST(p.amount AS DECIMAL(28, 8)))
            FROM purchases p WHERE p.customer_id = r.customer_id AND p.amount > 0), 4) AS DOUBLE) AS share
FROM purchases r WHERE amount < 0 GROUP BY customer_id
"""


def customer_refunds(spark: SparkSession, tables: str) -> DataFrame:
    """Per customer with refunds: refund rows, the refunded total (negative, to
    cents) and its ratio to the customer's positive spend (four places, null
    without positive spend).  Repeated rows count again; one pass, grouped by
    customer with partial aggregation.
    """
    purchases = read_table(spark, tables, "purchases").where(F.col("amount").isNotNull())
    money = as_money("amount")
    per = purchases.groupBy("customer_id").agg(
        F.count(F.when(F.col("amount") < 0, 1)).alias("refunds"),
        F.sum(F.when(F.col("amount") < 0, money)).alias("_neg"),
        F.sum(F.when(F.col("amount") > 0, money)).alias("_pos"),
    )
    return per.where(F.col("refunds") > 0).select(
        "customer_id", "refunds",
        round_half_up(F.col("_neg"), 2).alias("refunded"),
        F.when(F.col("_pos") > 0, F.round(F.col("_neg") / F.col("_pos"), 4).cast("double")).alias("share"),
    )


#: Customers at most whose items are looked up instead of paired.
MAX_LARGEST = 60

ITEMS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT customer_id, item_id FROM purchases),
n AS (SELECT item_id, count(*) AS buyers FROM b GROUP BY item_id),
p AS (SELECT x.item_id, y.item_id AS with_item_id, count(*) AS customers
      FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.item_id <> y.item_id GROUP BY ALL HAVING count(*) >= 10)
SELECT p.item_id, with_item_id, customers, customers / n.buyers AS confidence,
       customers / n.buyers / (w.buyers / (SELECT count(DISTINCT customer_id) FROM purchases)) AS lift
FROM p JOIN n ON n.item_id = p.item_id JOIN n w ON w.item_id = with_item_id
"""


def items_bought_together(spark: SparkSession, tables: str, min_customers: int = 10) -> DataFrame:
    """Ordered item pairs that at least ``min_customers`` customers bought, with confidence and lift.

    Items with fewer buyers than that are in no such pair and are dropped
    first.  The customers with the most items, one fewer than ``min_customers``, cannot
    make up such a pair alone.  So their items are not paired: the pairs of
    all others are looked up among them, which spares the pairs that only they have.
    """
    purchases = read_table(spark, tables, "purchases")
    bought = purchases.select("customer_id", "item_id").distinct()
    buyers = bought.groupBy("item_id").agg(F.count(F.lit(1)).alias("buyers")).where(F.col("buyers") >= min_customers)
    everyone = purchases.agg(F.countDistinct("customer_id")).first()[0]
    baskets = bought.where(F.col("customer_id").isNotNull()).join(buyers, "item_id", "left_semi")
    sizes = baskets.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    largest = [row[0] for row in sizes.orderBy(F.desc("n"), "customer_id").limit(max(0, min(min_customers - 1, MAX_LARGEST))).collect()]
    # One bit for each of them, set where they bought the item.
    bit = F.coalesce(*[F.when(F.col("customer_id") == customer, F.lit(1 << i).cast("bigint")) for i, customer in enumerate(largest)], F.lit(0).cast("bigint"))
    owners = baskets.groupBy("item_id").agg(F.bit_or(bit).alias("owners"))
    others = baskets.where(~F.col("customer_id").isin(largest)).withColumn("bought", F.lit(1))
    tasks = tasks_for(purchases.select("customer_id", "item_id"))
    pairs = pair_moments(rating_cells(others, "customer_id", "item_id", "bought"), tasks=tasks)
    pairs = pairs.where(F.col("n_pairs") >= min_customers - len(largest)).select("item_a", "item_b", "n_pairs")
    # One row for each item from here on.
    items = buyers.join(owners, "item_id")
    for side in ("a", "b"):
        pairs = pairs.join(items.select(
            F.col("item_id").alias(f"item_{side}"), F.col("buyers").alias(f"buyers_{side}"), F.col("owners").alias(f"owners_{side}")
        ), f"item_{side}")
    customers = F.col("n_pairs") + F.bit_count(F.col("owners_a").bitwiseAND(F.col("owners_b")))
    pairs = pairs.withColumn("customers", customers).where(F.col("customers") >= min_customers)
    # Both orders of a pair from one pass over the pairs.
    ordered = pairs.select("customers", F.inline(F.array(*[
        F.struct(
            F.col(f"item_{x}").alias("item_id"), F.col(f"item_{y}").alias("with_item_id"),
            F.col(f"buyers_{x}").alias("buyers"), F.col(f"buyers_{y}").alias("with_buyers"),
        ) for x, y in ("ab", "ba")
    ])))
    confidence = F.col("customers") / F.col("buyers")
    return ordered.select(
        "item_id", "with_item_id", "customers", confidence.alias("confidence"),
        (confidence / (F.col("with_buyers") / F.lit(everyone))).alias("lift"),
    )
