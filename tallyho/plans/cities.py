"""City price indices: cost ranking and a least-squares model of the cost of
living index from the other indices."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.operators.features import split_by_key
from tallyho.operators.metrics import regression_errors
from tallyho.operators.ranking import competition_rank
from tallyho.sources.tables import read_table

LABEL = "cost_of_living_index"
#: Explanatory indices, in coefficient order.
FEATURES = (
    "rent_index",
    "cost_of_living_plus_rent_index",
    "groceries_index",
    "restaurant_price_index",
    "local_purchasing_power_index",
)

CITY_COST_RANKING_SQL = """
SELECT CAST(rank() OVER (ORDER BY cost_of_living_index DESC) AS BIGINT) AS position,
       city_id, city, cost_of_living_index
FROM city_costs WHERE cost_of_living_index IS NOT NULL
ORDER BY position, city_id
"""


def city_cost_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """Cities from most to least expensive; equal indices share a position."""
    cities = read_table(spark, tables, "city_costs").where(F.col(LABEL).isNotNull())
    ranked = competition_rank(cities.select("city_id", "city", LABEL), LABEL, "city_id")
    return ranked.select("position", "city_id", "city", LABEL)


def _complete(spark: SparkSession, tables: str) -> DataFrame:
    cities = read_table(spark, tables, "city_costs")
    for c in (LABEL, *FEATURES):
        cities = cities.where(F.col(c).isNotNull())
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(cities)


def _fit(train: DataFrame):
    ols = LinearRegression(
        featuresCol="features", labelCol=LABEL, regParam=0.0, elasticNetParam=0.0, fitIntercept=True,
        standardization=False, solver="normal",
    )
    return ols.fit(train)


def living_cost_model(spark: SparkSession, tables: str, train_percent: int = 80):
    """Fitted least-squares model and the held-out rows."""
    train, test = split_by_key(_complete(spark, tables), "city_id", train_percent)
    return _fit(train), test


def living_cost_linear_fit(spark: SparkSession, tables: str) -> DataFrame:
    """One row per feature coefficient plus the intercept."""
    model, _ = living_cost_model(spark, tables)
    rows = [(name, float(c)) for name, c in zip(FEATURES, model.coefficients)]
    rows.append(("intercept", float(model.intercept)))
    return spark.createDataFrame(rows, "term string, coefficient double")


def living_cost_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Held-out cities with their true index and the model's prediction."""
    model, test = living_cost_model(spark, tables)
    return model.transform(test).select("city_id", F.col(LABEL).alias("label"), "prediction")


def living_cost_regression_errors(spark: SparkSession, tables: str) -> DataFrame:
    """Mean absolute and mean squared error on held-out cities."""
    return regression_errors(living_cost_predictions(spark, tables)).select("mae", "mse", "n")
