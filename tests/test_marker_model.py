"""Tests for the text classifiers: held-out performance and detection of injected label errors."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, year

from climatally import plans
from climatally.sources.tables import read_table, with_tables
from tests.building import make_entry, source
from tests.comparing import assert_same_rows


def make_agreement(number, title, markers, **overrides):
    marker_fields = {"adaptation_marker": markers[0], "mitigation_marker": markers[1]}
    return {"agreement_number": number, "title": title} | marker_fields | overrides


def make_separable_register():
    templates = [
        ("Flood barriers", (2, 0)),
        ("Solar parks", (0, 1)),
        ("School books", (0, 0)),
    ]
    return [
        make_agreement(f"{title} {n}", title, markers)
        for title, markers in templates
        for n in range(60)
    ]


def compute_roc_auc(scores_pdf):
    is_positive = scores_pdf.is_marked.astype(bool)
    rank_sum = scores_pdf.score.rank()[is_positive].sum()
    return (rank_sum - is_positive.sum() * (is_positive.sum() + 1) / 2) / (
        is_positive.sum() * (~is_positive).sum()
    )


@pytest.fixture(scope="module")
def trained(spark, sample, tmp_path_factory):
    model_dir = str(tmp_path_factory.mktemp("models"))
    return model_dir, plans.predict_missing_markers(spark, sample, model_dir)


def test_models_exceed_auc_threshold_on_temporal_holdout(trained):
    scores_pdf = trained[1].toPandas()
    assert scores_pdf.score.between(0, 1).all()
    assert (scores_pdf.predicted == (scores_pdf.score >= 0.5)).all()
    held_out = dict(list(scores_pdf[scores_pdf.split == "test"].groupby("marker")))
    assert compute_roc_auc(held_out["adaptation"]) > 0.8
    assert compute_roc_auc(held_out["mitigation"]) > 0.8


def test_saved_models_reproduce_scores(spark, sample, trained):
    model_dir, scores_df = trained
    assert_same_rows(plans.score_agreements(spark, sample, model_dir), scores_df)


def test_held_out_labels_do_not_leak_into_scores(spark, sample, trained):
    is_held_out = year("signed_on") >= 2022
    relabelled_df = read_table(spark, sample, "agreements").withColumns(
        {
            marker: when(is_held_out, 2).otherwise(col(marker))
            for marker in ("adaptation_marker", "mitigation_marker")
        }
    )
    rescored_df = plans.predict_missing_markers(spark, {"agreements": relabelled_df})
    columns = ("agreement_number", "marker", "score")
    assert_same_rows(rescored_df.select(*columns), trained[1].select(*columns))


def test_scoring_uses_full_text_and_is_case_insensitive(spark):
    unscreened = [
        make_agreement("lower", "flood barriers", (None, 9)),
        make_agreement("upper", None, (None, 9), description="FLOOD\nBARRIERS"),
        make_agreement(
            "long", "", (None, 9), description="Filler. " * 5000 + "Flood barriers"
        ),
    ]
    inputs = source(spark, agreements=make_separable_register() + unscreened)
    scores_df = plans.predict_missing_markers(spark, inputs).where(
        "split = 'unscreened'"
    )
    scores = {
        (row.agreement_number, row.marker): row.score for row in scores_df.collect()
    }
    assert len(scores) == 6
    assert scores["lower", "adaptation"] == scores["upper", "adaptation"]
    assert scores["long", "adaptation"] > 0.9 > 0.1 > scores["long", "mitigation"]


@pytest.mark.parametrize(
    "register",
    [
        [],
        [make_agreement("late", "Solar", (0, 2), signed_on=date(2023, 1, 1))],
        [make_agreement("one class", None, (0, 2))],
    ],
)
def test_scoring_handles_empty_or_single_class_training_data(spark, register):
    inputs = source(spark, agreements=register)
    scores = [
        row.score for row in plans.predict_missing_markers(spark, inputs).collect()
    ]
    assert len(scores) == 2 * len(register)
    assert all(0 < score < 1 for score in scores)
    assert plans.suspect_marker_review(spark, inputs).isEmpty()


def test_mislabelled_agreements_are_ranked_by_aid_at_stake(spark):
    mislabelled = [
        make_agreement("all wrong", "School books", (2, 0)),
        make_agreement("half wrong", "Solar parks", (2, 1)),
        make_agreement("never paid", "School books", (1, 1)),
    ]
    ledger = [
        make_entry(10.0, (2, 0), agreement_number="all wrong"),
        make_entry(None, (2, 0), agreement_number="all wrong"),
        make_entry(100.0, (2, 1), agreement_number="half wrong"),
        make_entry(999.0, (2, 0), agreement_number="Flood barriers 1"),
    ]
    inputs = source(
        spark, agreements=make_separable_register() + mislabelled, aid_ledger=ledger
    )
    ranked_df = plans.suspect_marker_review(spark, inputs)
    columns = (
        "place",
        "agreement_number",
        "doubted_markers",
        "climate_aid_mnok",
        "at_stake_mnok",
    )
    assert [tuple(row) for row in ranked_df.select(*columns).collect()] == [
        (1, "half wrong", "adaptation", 100.0, 60.0),
        (2, "all wrong", "adaptation", 10.0, 10.0),
        (3, "never paid", "adaptation,mitigation", 0.0, 0.0),
    ]


def test_review_detects_flipped_markers_in_real_register(spark, sample):
    # The test flips 2% of the markers. About as many are already mislabelled and count as false
    # positives here, so precision cannot be much higher than 0.5.
    data_dir = str(Path(sample).with_name("sf0.1"))
    marker_names = ("adaptation", "mitigation")
    register_df = read_table(spark, data_dir, "agreements")
    injected_errors = set()
    for name in marker_names:
        marker = col(f"{name}_marker")
        is_flipped = F.hash("agreement_number", lit(name)) % 50 == 0
        flipped_to_positive = register_df.where(is_flipped & (marker == 0)).collect()
        injected_errors |= {(row.agreement_number, name) for row in flipped_to_positive}
        noisy_marker = when(is_flipped, (marker == 0).cast("int")).otherwise(marker)
        register_df = register_df.withColumn(f"{name}_marker", noisy_marker)

    review = plans.suspect_marker_review(
        spark, with_tables(data_dir, agreements=register_df)
    ).collect()
    flagged = {
        (row.agreement_number, n)
        for row in review
        for n in row.doubted_markers.split(",")
    }
    assert len(injected_errors & flagged) / len(injected_errors) > 0.6
    assert len(injected_errors & flagged) / len(flagged) > 0.35
