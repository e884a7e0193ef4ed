"""Check logistic regression and calibration fits against their optimality conditions."""

import json

import numpy as np
import pytest

from riskloom.models import calibration, lbfgs, logistic
from riskloom.operators.frames import create_small_df
from riskloom.plans import refitting, scoring_sql
from riskloom.plans.preparation import train_test_split
from riskloom.plans.scoring import score_portfolio
from riskloom.sources.artifacts import read_linear_model
from riskloom.sources.tables import read_table
from tests import support
from tests.support import INF, pairwise_auc

MARGIN_SCHEMA = "sk_id_curr long, target int, margin double"


@pytest.fixture(scope="module")
def table(spark):
    rng, rows = np.random.default_rng(2), []
    for row_id in range(600):
        x = rng.normal()
        shop = [None, "a", "A"][row_id % 3]
        target = int(rng.random() < support.logistic(2 * x + (shop == "a") - 1))
        rows.append(
            (row_id, target, {7: None, 8: INF, 9: 500.0}.get(row_id, x), 0.1, shop)
        )
    return create_small_df(
        spark,
        rows,
        "sk_id_curr long, target int, x double, constant double, shop string",
    )


def test_solver_minimises_regularised_loss(table):
    manifest = [*logistic.fit_manifest(table), "SHOP"]
    assert manifest == ["X", "CONSTANT", "SHOP_A", "SHOP_a", "SHOP"]
    model, solution = logistic.fit_linear_model(
        logistic.build_labelled_inputs(table, manifest), manifest
    )

    pdf = table.toPandas()
    numeric_features = np.nan_to_num(pdf[["x", "constant"]], posinf=0)
    x = np.column_stack(
        [numeric_features, pdf.shop == "A", pdf.shop == "a", np.zeros(len(pdf))]
    )
    assert model.scaler.centers == pytest.approx(x.mean(axis=0))
    assert model.scaler.scales == pytest.approx(
        np.where(np.ptp(x, axis=0) > 0, x.std(axis=0), 1)
    )
    z = (x - model.scaler.centers) / model.scaler.scales
    residual = (
        support.logistic(z @ model.weights + model.intercept) - pdf.target.to_numpy()
    )
    gradient = [
        *(residual @ z / len(z) + 0.01 * np.array(model.weights)),
        residual.mean(),
    ]
    assert solution.converged and gradient == pytest.approx([0] * 6, abs=1e-12)


@pytest.mark.parametrize("width", [114, 2000])
def test_solver_tolerance_is_independent_of_one_hot_width(spark, width):
    rng = np.random.default_rng(width)
    shop = np.arange(6000) % (width - 1)
    amount = 1000 + rng.normal(size=6000)
    target = (rng.random(6000) < support.logistic(amount - 1001 + shop % 2)).astype(int)
    rows = zip(
        range(6000),
        target.tolist(),
        amount.tolist(),
        (f"{shop_id:04}" for shop_id in shop),
    )
    df = create_small_df(
        spark, rows, "sk_id_curr long, target int, amount double, shop string"
    )
    manifest = logistic.fit_manifest(df)
    model, solution = logistic.fit_linear_model(
        logistic.build_labelled_inputs(df, manifest), manifest
    )

    z = (
        np.column_stack([amount, np.eye(width - 1)[shop]]) - model.scaler.centers
    ) / model.scaler.scales
    residual = support.logistic(z @ model.weights + model.intercept) - target
    gradient = np.append(
        residual @ z / len(z) + 0.01 * np.array(model.weights), residual.mean()
    )
    assert (
        len(manifest) == width and solution.converged and np.abs(gradient).max() < 1e-12
    )


def test_lbfgs_reports_non_convergence_at_max_passes(monkeypatch):
    curvatures = np.logspace(-3, 1, 20)

    def quadratic_objective(x):
        return curvatures @ x**2 / 2, curvatures * x

    assert lbfgs.minimise(quadratic_objective, np.ones(20))[2]
    monkeypatch.setattr(lbfgs, "MAX_PASSES", 5)
    assert lbfgs.minimise(quadratic_objective, np.ones(20))[1:] == (5, False)


def test_fit_linear_model_returns_none_for_single_class(table):
    inputs_df = logistic.build_labelled_inputs(table.where("target = 1"), ["X"])
    assert logistic.fit_linear_model(inputs_df, ["X"]) is None


def test_refitted_weights_have_zero_gradient(spark, data_dir, database, tmp_path):
    database.register(
        "refitted",
        refitting.refit_logistic_weights(spark, data_dir, str(tmp_path)).toArrow(),
    )
    gradients = database.sql(
        f"WITH {scoring_sql.PORTFOLIO_CTES} SELECT ordinal, avg(default_probability - target),"
        " if(min(x) < max(x), covar_pop(x, default_probability - target) / stddev_pop(x), 0)"
        " FROM portfolio_inputs JOIN refitted USING (sk_id_curr)"
        " JOIN application_train USING (sk_id_curr) GROUP BY ordinal ORDER BY ordinal"
    ).fetchall()
    weights = read_linear_model(spark, str(tmp_path)).weights
    assert [grad for _, _, grad in gradients] == pytest.approx(
        [-0.01 * weight for weight in weights], abs=1e-7
    )
    assert gradients[0][1] == pytest.approx(0, abs=1e-8)
    assert json.loads((tmp_path / "report.json").read_text())["converged"]


def test_trained_artifacts_reproduce_holdout_scores_and_auc(spark, data_dir, tmp_path):
    holdout = refitting.train_scoring_artifacts(
        spark, data_dir, str(tmp_path)
    ).toPandas()
    test_split = train_test_split(spark, data_dir).where("is_test").toPandas()
    assert sorted(holdout.sk_id_curr) == sorted(test_split.sk_id_curr)
    auc = pairwise_auc(holdout.target, holdout.default_probability)
    assert (
        0.6
        < json.loads((tmp_path / "report.json").read_text())["holdout_auc"]
        == round(auc, 4)
    )
    rescored = (
        score_portfolio(spark, data_dir, model_dir=str(tmp_path))
        .toPandas()
        .set_index("sk_id_curr")
    )
    assert list(rescored.default_probability[holdout.sk_id_curr]) == pytest.approx(
        list(holdout.default_probability)
    )
    features = set(read_linear_model(spark, str(tmp_path)).features)
    assert {"EXT_SOURCE_2", "NAME_CONTRACT_TYPE_Term loan"} <= features
    assert (
        not {"NAME_CONTRACT_TYPE", "TARGET", "SK_ID_CURR", "IS_TEST", "CC_SK_DPD_MAX"}
        & features
    )


@pytest.mark.parametrize("labels", [(0, 0, 0, 0), (0, 0, 1, 1), (1, 1, 0, 0)])
def test_fit_sigmoid_returns_none_for_separable_classes(spark, labels):
    margins_df = create_small_df(
        spark, zip(range(4), labels, (-1.0, 0.0, 0.0, 1.0)), MARGIN_SCHEMA
    )
    assert calibration.fit_sigmoid(margins_df) is None


def test_sigmoid_calibration_maximises_likelihood(spark, data_dir, database, tmp_path):
    calibrated = refitting.calibrate_trees_sigmoid(
        spark, data_dir, str(tmp_path)
    ).toPandas()
    labels = database.sql("SELECT sk_id_curr, target FROM application_train").df()
    pdf = calibrated.merge(labels).merge(
        database.sql(scoring_sql.PORTFOLIO_TREE_SCORES).df()
    )
    saved_params = json.loads((tmp_path / "sigmoid_calibration.json").read_text())
    assert json.loads((tmp_path / "report.json").read_text())["converged"]
    assert list(pdf.raw_probability) == pytest.approx(list(pdf.default_probability))
    expected = support.logistic(
        saved_params["slope"] * pdf.margin + saved_params["offset"]
    )
    assert list(pdf.calibrated_probability) == pytest.approx(expected)
    residual = pdf.calibrated_probability - pdf.target
    assert (residual.mean(), (residual * pdf.margin).mean()) == pytest.approx(
        (0, 0), abs=1e-12
    )


def test_isotonic_calibration_matches_pool_adjacent_violators(
    spark, like_a_cluster, data_dir, folder
):
    calibrated_df = refitting.calibrate_trees_isotonic(spark, data_dir, folder)
    labels_df = read_table(spark, data_dir, "application_train").select(
        "sk_id_curr", "target"
    )
    pdf = calibrated_df.join(labels_df, "sk_id_curr").toPandas()
    steps = []
    for margin, targets in pdf.groupby("margin").target:
        steps.append(([margin], list(targets)))
        while len(steps) > 1 and np.mean(steps[-2][1]) >= np.mean(steps[-1][1]):
            steps[-2:] = [(steps[-2][0] + steps[-1][0], steps[-2][1] + steps[-1][1])]
    expected = {
        margin: np.mean(targets) for margins, targets in steps for margin in margins
    }
    assert list(pdf.calibrated_probability) == pytest.approx(
        list(pdf.margin.map(expected))
    )
    saved_steps = sorted(read_table(spark, folder, "isotonic_calibration").collect())
    assert np.array(saved_steps) == pytest.approx(
        np.array([(np.mean(t), m[0], m[-1]) for m, t in steps])
    )


@pytest.mark.parametrize(
    "labels, rates",
    [
        ((), ()),
        ((1, 1, 1, 1), (1, 1, 1, 1)),
        ((0, 1, 0, 1), (0, 0.5, 0.5, 1)),
        ((1, 0, 0, 0), (0.25,) * 4),
    ],
)
def test_isotonic_handles_empty_input_single_class_ties_and_reversed_scores(
    spark, labels, rates
):
    margins_df = create_small_df(
        spark, zip(range(4), labels, (-1.0, -0.0, 0.0, 1.0)), MARGIN_SCHEMA
    )
    calibrated_df = calibration.apply_isotonic_steps(
        margins_df, calibration.fit_isotonic(margins_df), "rate"
    )
    assert support.collect_sorted(calibrated_df.select("sk_id_curr", "rate")) == list(
        enumerate(rates)
    )


def test_fit_isotonic_collects_only_pooled_steps(spark, like_a_cluster, monkeypatch):
    margins_df = spark.range(50_000).selectExpr(
        "int(pmod(xxhash64(id), 50000) < id) AS target", "double(id) AS margin"
    )
    monkeypatch.setattr(calibration, "MAX_STEPS", 500)
    assert sum(step.rows for step in calibration.fit_isotonic(margins_df)) == 50_000
    monkeypatch.setattr(calibration, "MAX_STEPS", 5)
    with pytest.raises(ValueError, match="more than 5 rows"):
        calibration.fit_isotonic(margins_df)
