"""The learned triage: held-out quality against the score alone, determinism, and the feature-set rule."""

from __future__ import annotations

import random
from datetime import date, timedelta

from spendlens.operators import feedback, triage
from spendlens.plans import dataset
from spendlens.sources.billing import read_table


def test_cross_validated_auc_not_below_score(spark, sf_mid):
    scored = dataset.scored(spark, sf_mid)
    verdicts = feedback.feedback_latest(read_table(spark, sf_mid, "anomaly_feedback"))
    model_auc, score_auc = triage.cross_validated_auc(scored, verdicts, read_table(spark, sf_mid, "connector_catalog"))
    assert model_auc >= score_auc - 0.02


def test_same_seed_same_output_and_only_unlabelled_flagged_days(spark, sf_mid):
    first = dataset.anomaly_triage_model(spark, sf_mid)
    second = dataset.anomaly_triage_model(spark, sf_mid)
    key = ["connector", "usage_date"]
    rows = first.orderBy(*key).collect()
    assert rows == second.orderBy(*key).collect()
    assert all(0.0 <= r["p_waste"] <= 1.0 for r in rows)
    flagged = dataset.anomaly_flags(spark, sf_mid).select(*key).distinct()
    assert first.join(flagged, key, "left_anti").count() == 0
    labelled = (
        feedback.feedback_latest(read_table(spark, sf_mid, "anomaly_feedback"))
        .where("verdict in ('confirmed_waste', 'expected_growth', 'false_alarm')")
        .select(*key)
    )
    assert first.join(labelled, key, "left_semi").count() == 0


def test_noise_features_do_not_replace_the_score(spark):
    # Made-up labelled days: the label follows the score, every other feature is noise.
    rng = random.Random(7)
    rows = []
    for i in range(240):
        score = rng.uniform(0.0, 10.0)
        label = 1.0 if score + rng.gauss(0.0, 2.5) > 6.0 else 0.0
        noise = [rng.random() for _ in triage.FULL_FEATURES[1:]]
        rows.append((f"c{i % 6}", date(2026, 1, 1) + timedelta(days=i), True, score, *noise, label))
    columns = ["connector", "usage_date", "flagged", *triage.FULL_FEATURES, "label"]
    model = triage.fit_triage(spark.createDataFrame(rows, columns))
    assert model is None  # the score alone ranks


def test_any_number_of_verdicts_is_enough_to_fit(spark):
    # Made-up flagged days with no verdict, one verdict, and verdicts of one kind.
    values = [0.0] * (len(triage.FULL_FEATURES) - 1)
    days = [("c", date(2026, 1, 1) + timedelta(days=i), True, 4.0 + i, *values, 1.0) for i in range(3)]
    columns = "connector string, usage_date date, flagged boolean, " + ", ".join(f"{c} double" for c in (*triage.FULL_FEATURES, "label"))
    for labelled in ([], days[:1], days):
        model = triage.fit_triage(spark.createDataFrame(labelled, columns))
        scored = triage.score_days(model, spark.createDataFrame(days, columns).drop("label")).collect()
        assert len(scored) == 3 and all(0.0 <= r["p_waste"] <= 1.0 for r in scored)
