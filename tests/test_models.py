import pytest
from compare import assert_same_rows, duck_rows, spark_rows
from pyspark.sql import functions as F
from tallyho.operators.metrics import accuracy, log_likelihood, roc_auc
from tallyho.plans import cities as C
from tallyho.plans import patients as P


def test_split_matches_sql(spark, duck, sf001):
    assert_same_rows(spark_rows(P.patient_split(spark, sf001)), duck_rows(duck, P.PATIENT_SPLIT_SQL))


def test_split_ignores_partitioning(spark, sf001):
    a = spark_rows(P.patient_split(spark, sf001))
    b = P.patient_split(spark, sf001).repartition(5).collect()
    assert sorted(a) == sorted(tuple(r) for r in b)


def test_category_index_matches_sql(spark, duck, sf001):
    assert_same_rows(spark_rows(P.patient_category_index(spark, sf001)), duck_rows(duck, P.PATIENT_CATEGORY_INDEX_SQL))


def test_ranking_matches_sql(spark, duck, sf001):
    assert_same_rows(spark_rows(C.city_cost_ranking(spark, sf001)), duck_rows(duck, C.CITY_COST_RANKING_SQL), ordered=True)


def test_drug_tree_is_accurate(spark, duck, sf001):
    rows = spark_rows(P.drug_tree_classifier(spark, sf001))
    held = duck_rows(duck, f"SELECT count(*) FROM patients WHERE age IS NOT NULL AND na_to_k IS NOT NULL "
                           f"AND {P.bucket_sql('patient_id')} >= 70")[0][0]
    assert len(rows) == held
    acc = sum(1 for _, d, p in rows if d == p) / len(rows)
    assert acc >= 0.9
    (correct, incorrect, percent), = spark_rows(P.drug_accuracy(spark, sf001))
    assert correct + incorrect == held
    assert abs(percent - round(100 * correct / held, 2)) < 1e-9
    cm = spark_rows(P.drug_confusion_matrix(spark, sf001))
    assert sum(n for *_, n in cm) == held


def test_fracture_model(spark, duck, sf001):
    rows = spark_rows(P.fracture_logistic(spark, sf001))
    assert all(0.0 <= p <= 1.0 and pred == (1 if p > 0.5 else 0) for _, _, p, pred in rows)
    (auc, n), = spark_rows(P.fracture_roc_auc(spark, sf001))
    assert n == len(rows)
    # Brute-force AUC over all positive/negative pairs, ties counted half.
    pos = [p for _, y, p, _ in rows if y == 1]
    neg = [p for _, y, p, _ in rows if y == 0]
    brute = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg) / (len(pos) * len(neg))
    assert abs(auc - brute) < 1e-12
    assert auc >= 0.75
    ll = spark_rows(P.fracture_log_likelihood(spark, sf001))
    assert sum(n for _, n, _ in ll) == len(rows)
    assert all(v <= 0 for *_, v in ll)


def test_metric_edge_cases(spark):
    # Made-up scored rows.
    df = spark.createDataFrame([("a", 1, 0.5), ("a", 0, 0.5), ("b", 1, 0.5), ("b", 1, 0.0)],
                               "g string, label int, probability double")
    got = dict((g, v) for g, _, v in spark_rows(log_likelihood(df, "g")))
    assert abs(got["a"] - (-1.386294)) < 1e-6
    assert got["b"] == float("-inf")
    (auc, n), = spark_rows(roc_auc(df))
    assert n == 4 and abs(auc - (0.5 * 1 + 0 * 1 + 0.5 * 1) / 3) < 1e-12
    (auc1, n1), = spark_rows(roc_auc(df.where("label = 1")))
    assert auc1 is None and n1 == 3
    empty = spark_rows(accuracy(df.where("false").withColumn("prediction", F.col("label")), "label"))
    assert empty == [(0, 0, None)]


def test_linear_fit_recovers_planted_coefficients(spark, tmp_dir):
    # Made-up cities with an exact linear cost index.
    rows = []
    for i in range(60):
        r, cr, g, rp, lp = i % 7, (i * 3) % 11, (i * 5) % 13, (i * 7) % 17, (i * 11) % 19
        rows.append((i, f"C{i}", 1 + 2 * r - 3 * cr + 0.5 * g + 0 * rp + 4 * lp, float(r), float(cr), float(g),
                     float(rp), float(lp)))
    spark.createDataFrame(rows, ", ".join(f"{n} {t}" for n, t in [
        ("city_id", "bigint"), ("city", "string"), ("cost_of_living_index", "double"), ("rent_index", "double"),
        ("cost_of_living_plus_rent_index", "double"), ("groceries_index", "double"),
        ("restaurant_price_index", "double"), ("local_purchasing_power_index", "double")])) \
        .write.parquet(f"{tmp_dir}/city_costs.parquet")
    coef = dict(spark_rows(C.living_cost_linear_fit(spark, tmp_dir)))
    want = {"rent_index": 2, "cost_of_living_plus_rent_index": -3, "groceries_index": 0.5,
            "restaurant_price_index": 0, "local_purchasing_power_index": 4, "intercept": 1}
    for k, v in want.items():
        assert abs(coef[k] - v) < 1e-6
    (mae, mse, n), = spark_rows(C.living_cost_regression_errors(spark, tmp_dir))
    assert n > 0 and mae < 1e-6 and mse < 1e-9


def test_linear_fit_on_tables(spark, sf001):
    coef = spark_rows(C.living_cost_linear_fit(spark, sf001))
    assert len(coef) == 6
    preds = spark_rows(C.living_cost_predictions(spark, sf001))
    (mae, mse, n), = spark_rows(C.living_cost_regression_errors(spark, sf001))
    assert n == len(preds)


@pytest.mark.parametrize("few", [False, True])
def test_running_sum_matches_brute_force(spark, monkeypatch, few):
    from tallyho.operators import ranking
    from tallyho.operators.ranking import running_sum_before

    if few:  # more ranges than the first look cuts, and several blocks of them
        monkeypatch.setattr(ranking, "FIRST_QUANTILES", 4)
        monkeypatch.setattr(ranking, "RANGES_PER_BLOCK", 3)
    # Made-up keys with gaps and negatives.
    rows = [(k * 0.37 - 20.0, (k * 7) % 5) for k in range(300)]
    df = spark.createDataFrame(rows, "k double, v long")
    for desc in (False, True):
        got = dict(spark_rows(running_sum_before(df, "k", "v", "before", descending=desc, rows_per_range=20).select("k", "before")))
        for k, _ in rows:
            want = sum(v for k2, v in rows if (k2 > k if desc else k2 < k))
            assert got[k] == want


def test_the_number_of_ranges_follows_the_rows(spark):
    from pyspark.sql import functions as F

    from tallyho.operators.ranking import with_ranges

    for rows in (0, 1, 90, 9000):
        found = with_ranges(spark.range(rows), F.col("id"), 100).groupBy("_range").count().collect()
        assert len(found) == -(-rows // 100) and all(r["count"] < 200 for r in found)


def test_positions_in_group_match_row_numbers(spark):
    from tallyho.operators.ranking import positions_in_group

    # Made-up rows: one group holds most rows, ids interleave across groups.
    rows = [(("big" if i % 5 else f"g{i % 3}"), i * 3 + (i % 2)) for i in range(400)]
    df = spark.createDataFrame(rows, "g string, id long")
    got = {(g, i): p for g, i, p in spark_rows(positions_in_group(df, ["g"], "id", rows_per_range=50))}
    for g in {g for g, _ in rows}:
        ids = sorted(i for g2, i in rows if g2 == g)
        for p, i in enumerate(ids, start=1):
            assert got[(g, i)] == p


def test_tree_scores_unseen_categories(spark):
    from tallyho.plans.patients import drug_predictions

    # Made-up patients: the drug is set by blood pressure alone; one held-out row has a
    # blood-pressure value never seen in training and another a null sex.
    rows = []
    for i in range(600):
        bp = ("HIGH", "NORMAL", "LOW")[i % 3]
        drug = {"HIGH": "DrugA", "NORMAL": "DrugX", "LOW": "DrugY"}[bp]
        rows.append((i, 40.0 + i % 30, "F" if i % 2 else "M", bp, "HIGH", 10.0 + (i % 7), drug))
    rows.append((10001, 50.0, "F", "VERY HIGH", "NORMAL", 12.0, "DrugA"))
    rows.append((10003, 51.0, None, "LOW", "NORMAL", 12.0, "DrugY"))
    df = spark.createDataFrame(
        rows, "patient_id bigint, age double, sex string, bp string, cholesterol string, na_to_k double, drug string"
    )
    got = {pid: (drug, pred) for pid, drug, pred in spark_rows(drug_predictions(df))}
    seen = {pid: v for pid, v in got.items() if pid < 10_000}
    assert seen and all(d == p for d, p in seen.values())
    # Both odd rows are held out by their md5 bucket, so both must be scored.
    assert got[10001][1] in {"DrugA", "DrugX", "DrugY"}
    assert got[10003][1] == "DrugY"


def test_splits_are_disjoint_and_complete(spark):
    from tallyho.operators.features import split

    df = spark.range(500).withColumnRenamed("id", "k")
    for kwargs in ({"key": "k"}, {"seed": 5}):
        train, test = split(df, 0.8, **kwargs)
        a = {r[0] for r in spark_rows(train)}
        b = {r[0] for r in spark_rows(test)}
        assert not (a & b) and a | b == set(range(500))
        assert 300 < len(a) < 480
