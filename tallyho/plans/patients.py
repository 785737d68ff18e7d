"""Patient models: reproducible splits, category codes, a decision tree for
the prescribed drug and a logistic regression for fractures, with their
evaluation reports."""

from __future__ import annotations

from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.functions.buckets import is_train
from tallyho.operators.features import category_codes, feature_pipeline, fit_pipeline, split_by_key
from tallyho.operators.metrics import accuracy, confusion, log_likelihood, roc_auc
from tallyho.sources.tables import read_table

#: Categorical patient fields that get numeric codes.
CATEGORY_COLUMNS = ("sex", "bp", "cholesterol", "medication", "drug")

# --- patient_split ------------------------------------------------------------------

PATIENT_SPLIT_SQL = """
SELECT patient_id,
       CASE WHEN CAST(('0x' || substr(md5('1:' || CAST(patient_id AS VARCHAR)), 1, 8)) AS BIGINT) % 100 < 80
            THEN 'train' ELSE 'test' END AS split
FROM patients
"""


def patient_split(spark: SparkSession, tables: str, train_percent: int = 80) -> DataFrame:
    """``train`` or ``test`` per patient from the md5 bucket of its id."""
    patients = read_table(spark, tables, "patients").select("patient_id")
    return patients.select(
        "patient_id", F.when(is_train("patient_id", train_percent), "train").otherwise("test").alias("split")
    )


# --- patient_category_index -------------------------------------------------------------

PATIENT_CATEGORY_INDEX_SQL = """
WITH s AS (SELECT 'sex' AS column_name, sex AS value FROM patients
           UNION ALL SELECT 'bp', bp FROM patients
           UNION ALL SELECT 'cholesterol', cholesterol FROM patients
           UNION ALL SELECT 'medication', medication FROM patients
           UNION ALL SELECT 'drug', drug FROM patients),
c AS (SELECT column_name, value, count(*) AS n FROM s WHERE value IS NOT NULL GROUP BY ALL)
SELECT column_name, value, n,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) - 1 AS INT) AS code
FROM c
"""


def patient_category_index(spark: SparkSession, tables: str) -> DataFrame:
    """Codes per categorical field: the commonest value is 0, ties to the smaller value."""
    return category_codes(read_table(spark, tables, "patients"), CATEGORY_COLUMNS)


# --- drug_tree_classifier and its reports -------------------------------------------------

TREE_NUMERIC = ("age", "na_to_k")
TREE_CATEGORIES = ("sex", "bp", "cholesterol")


def drug_predictions(patients: DataFrame, train_percent: int = 70, seed: int = 1) -> DataFrame:
    """``patient_id, drug, prediction`` for held-out patients from a depth-5 Gini tree.

    Category codes and the label index are learned on training rows only;
    a category unseen there (or null) has its own code and is still scored.
    """
    rows = patients.where(F.col("age").isNotNull() & F.col("na_to_k").isNotNull())
    train, test = split_by_key(rows, "patient_id", train_percent)
    label = StringIndexer(inputCol="drug", outputCol="label", handleInvalid="keep")
    tree = DecisionTreeClassifier(
        featuresCol="features", labelCol="label", impurity="gini", maxDepth=5, maxBins=32, seed=seed
    )
    stages = [*feature_pipeline(TREE_NUMERIC, TREE_CATEGORIES, one_hot=False), label, tree]
    model = fit_pipeline(train, stages)
    labels = model.stages[-2].labels
    back = IndexToString(inputCol="prediction", outputCol="predicted_drug", labels=list(labels))
    scored = back.transform(model.transform(test))
    return scored.select("patient_id", "drug", F.col("predicted_drug").alias("prediction"))


def drug_tree_classifier(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted drug for every held-out patient (70/30 keyed split)."""
    return drug_predictions(read_table(spark, tables, "patients"))


def drug_confusion_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Held-out patients per (true drug, predicted drug) cell that occurs."""
    return confusion(drug_tree_classifier(spark, tables), "drug")


def drug_accuracy(spark: SparkSession, tables: str) -> DataFrame:
    """Correct and incorrect held-out predictions and percent correct."""
    return accuracy(drug_tree_classifier(spark, tables), "drug")


# --- fracture_logistic and its reports ------------------------------------------------------

LOGISTIC_NUMERIC = ("age", "weight_kg", "height_cm", "waiting_time", "bmd")
LOGISTIC_CATEGORIES = ("sex", "medication")


def fracture_predictions(patients: DataFrame, train_percent: int = 80) -> DataFrame:
    """``patient_id, label, probability, prediction`` for held-out patients.

    Unregularised binary logistic regression with an intercept (at most 100
    iterations) on the numeric fields and one-hot coded sex and medication.
    Rows with a null numeric feature are dropped.
    """
    rows = patients.where(F.col("fracture").isNotNull())
    for c in LOGISTIC_NUMERIC:
        rows = rows.where(F.col(c).isNotNull())
    rows = rows.withColumn("label", (F.col("fracture") == "fracture").cast("int"))
    train, test = split_by_key(rows, "patient_id", train_percent)
    lr = LogisticRegression(
        featuresCol="features", labelCol="label", regParam=0.0, elasticNetParam=0.0, maxIter=100,
        fitIntercept=True, family="binomial",
    )
    model = fit_pipeline(train, [*feature_pipeline(LOGISTIC_NUMERIC, LOGISTIC_CATEGORIES, one_hot=True), lr])
    scored = model.transform(test)
    prob = vector_to_array("probability")[1]
    return scored.select(
        "patient_id", F.col("label").cast("int").alias("label"), prob.alias("probability"),
        F.when(prob > 0.5, 1).otherwise(0).cast("int").alias("prediction"),
    )


def fracture_logistic(spark: SparkSession, tables: str) -> DataFrame:
    """Fracture probability and class for every held-out patient (80/20 keyed split)."""
    return fracture_predictions(read_table(spark, tables, "patients"))


def fracture_roc_auc(spark: SparkSession, tables: str) -> DataFrame:
    """Exact ROC AUC of the fracture model on held-out patients."""
    return roc_auc(fracture_logistic(spark, tables), "label", "probability")


def fracture_log_likelihood(spark: SparkSession, tables: str) -> DataFrame:
    """Log-likelihood of held-out outcomes per medication group."""
    patients = read_table(spark, tables, "patients")
    scored = fracture_predictions(patients).join(patients.select("patient_id", "medication"), "patient_id")
    return log_likelihood(scored, "medication").select("medication", "n", "log_likelihood")


def bucket_sql(id_sql: str) -> str:
    """The md5 bucket in DuckDB syntax, for checks."""
    return f"CAST(('0x' || substr(md5('1:' || CAST({id_sql} AS VARCHAR)), 1, 8)) AS BIGINT) % 100"


