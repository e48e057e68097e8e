"""Text classifiers that predict an agreement's climate markers.

One logistic regression per marker is trained on the text of screened agreements. The scores are
advisory, for the people who assign the markers; no job here modifies a marker.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    desc,
    inline,
    isnotnull,
    lit,
    struct,
    when,
    xxhash64,
    year,
)

from climatally.functions import scopes
from climatally.functions.labels import concat_matching_labels, first_matching_label
from climatally.functions.markers import (
    MARKERS,
    Weights,
    has_objective,
    is_marked,
    is_screened,
    net_mnok,
)
from climatally.functions.sums import sum_ignoring_nulls, or_zero
from climatally.operators.ranking import with_global_row_number
from climatally.policy import STANDARD_POLICY, Policy
from climatally.sources.tables import Source, read_table
from climatally.workspace import run_concurrently, materialise, resolve_output_folder

_WORD_PATTERN = r"[\p{L}\p{N}]+"
# Feature hashing keeps the model size fixed regardless of vocabulary size.
_WORD_BUCKETS = 2**15
_REGULARISATION = 0.002
_MAX_ITERATIONS = 30
_TOLERANCE = 1e-4
# Further decimals would only reflect floating-point noise from the gradient aggregation order.
_SCORE_DECIMALS = 6


def predict_missing_markers(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    test_from_year: int = 2022,
) -> DataFrame:
    """Predict the probability of each climate objective for every agreement.

    The models are trained on agreements signed before `test_from_year`. Later agreements are held
    out to measure performance on data that is newer than the training set.
    The models are saved to `out_dir` for `score_agreements`.
    """
    folder = resolve_output_folder(spark, out_dir)
    agreements = materialise(_with_features(read_table(spark, source, "agreements")))

    def train_and_save(name: str) -> LogisticRegressionModel:
        model = _fit_marker_model(
            agreements.filter(_assign_split(MARKERS[name], test_from_year) == "train"),
            name,
        )
        model.write().overwrite().save(_model_path(folder, name))
        return model

    models = run_concurrently(
        spark, (partial(train_and_save, name) for name in MARKERS)
    )
    return _predict(agreements, dict(zip(MARKERS, models)), test_from_year)


def score_agreements(
    spark: SparkSession, source: Source, model_dir: str, test_from_year: int = 2022
) -> DataFrame:
    """Score agreements with the models that `predict_missing_markers` saved to `model_dir`."""
    models = {
        name: LogisticRegressionModel.load(_model_path(model_dir, name))
        for name in MARKERS
    }
    agreements = _with_features(read_table(spark, source, "agreements"))
    return _predict(agreements, models, test_from_year)


def suspect_marker_review(
    spark: SparkSession,
    source: Source,
    policy: Policy = STANDARD_POLICY,
    score_threshold: float = 0.12,
) -> DataFrame:
    """Rank marked agreements whose text does not support a marker, by the amount of aid affected.

    A marker is flagged if its predicted probability is below `score_threshold`. Scores come from
    two-fold cross-validation, so an incorrect marker cannot leak into its own score.
    `at_stake_mnok` is the part of the agreement's `climate_aid_mnok` that would no longer count
    without the flagged markers; null amounts are treated as 0.

    The default threshold gave the best precision/recall trade-off on a register with known markers
    flipped. Raising it mostly adds false positives: correctly marked agreements with vague text.
    """
    agreements = materialise(_with_features(read_table(spark, source, "agreements")))
    scored = materialise(
        _cross_validated_scores(agreements).filter(is_marked()).drop("features")
    )
    flag_conditions = {
        name: has_objective(marker) & (col(f"{name}_score") < score_threshold)
        for name, marker in MARKERS.items()
    }
    flagged = scored.withColumn(
        "doubted_markers", concat_matching_labels(flag_conditions)
    ).filter(col("doubted_markers") != "")

    net = net_mnok()
    weights = Weights(policy.secondary_weight)
    aid_totals = (
        read_table(spark, source, "aid_ledger")
        .filter(scopes.aid(policy) & is_marked())
        .groupBy("agreement_number")
        .agg(
            sum_ignoring_nulls(net * weights.climate).alias("climate_mnok"),
            sum_ignoring_nulls(net * weights.adaptation).alias("adaptation_mnok"),
            sum_ignoring_nulls(net * weights.mitigation).alias("mitigation_mnok"),
        )
    )
    unflagged_mnok = coalesce(
        *(when(~flag_conditions[name], col(f"{name}_mnok")) for name in MARKERS)
    )
    review = flagged.join(aid_totals, "agreement_number", "left").select(
        "agreement_number",
        "title",
        "doubted_markers",
        *(
            column
            for name, marker in MARKERS.items()
            for column in (marker, f"{name}_score")
        ),
        or_zero("climate_mnok").alias("climate_aid_mnok"),
        (or_zero("climate_mnok") - or_zero(unflagged_mnok)).alias("at_stake_mnok"),
    )
    return with_global_row_number(
        materialise(review), [desc("at_stake_mnok"), "agreement_number"]
    )


def _with_features(agreements: DataFrame) -> DataFrame:
    """Add binary bag-of-words `features` from the title and description; drop the description."""
    texts = agreements.withColumn("text", concat_ws(" ", "title", "description"))
    tokenizer = RegexTokenizer(
        inputCol="text", outputCol="words", pattern=_WORD_PATTERN, gaps=False
    )
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=_WORD_BUCKETS, binary=True
    )
    return hashing_tf.transform(tokenizer.transform(texts)).drop(
        "description", "text", "words"
    )


def _screening_label(marker: str) -> Column:
    """Return the screening decision as a boolean, or null if there is no valid decision."""
    return when(is_screened(marker), has_objective(marker))


def _assign_split(marker: str, test_from_year: int) -> Column:
    holdout_conditions = {
        "unscreened": ~is_screened(marker),
        "test": year("signed_on") >= test_from_year,
    }
    return first_matching_label(holdout_conditions).otherwise("train")


def _fit_marker_model(agreements: DataFrame, name: str) -> LogisticRegressionModel:
    """Fit a classifier for one marker on the agreements that were screened for it.

    One empty-text example per class acts as a prior. This keeps the model well defined when the
    register contains only one class, or no screened agreements at all.
    """
    label = _screening_label(MARKERS[name]).cast("double").alias("label")
    examples = agreements.select(label, "features").filter(isnotnull("label"))
    prior_examples = agreements.sparkSession.range(0, 2, numPartitions=1).select(
        col("id").cast("double").alias("label"),
        lit("").alias("title"),
        lit("").alias("description"),
    )
    estimator = LogisticRegression(
        regParam=_REGULARISATION,
        standardization=False,
        maxIter=_MAX_ITERATIONS,
        tol=_TOLERANCE,
    )
    return estimator.fit(
        examples.union(_with_features(prior_examples).select("label", "features"))
    )


def _with_scores(
    agreements: DataFrame, models: Mapping[str, LogisticRegressionModel]
) -> DataFrame:
    """Add each model's positive-class probability as a column named after the model."""
    for name, model in models.items():
        probability = F.round(vector_to_array(col("probability"))[1], _SCORE_DECIMALS)
        probability_model = model.setRawPredictionCol("").setPredictionCol("")
        scored = probability_model.transform(agreements)
        agreements = scored.withColumn(name, probability).drop("probability")
    return agreements


def _predict(
    agreements: DataFrame,
    models: Mapping[str, LogisticRegressionModel],
    test_from_year: int,
) -> DataFrame:
    marker_structs = [
        struct(
            lit(name).alias("marker"),
            _screening_label(marker).alias("is_marked"),
            _assign_split(marker, test_from_year).alias("split"),
            col(name).alias("score"),
        )
        for name, marker in MARKERS.items()
    ]
    scores = _with_scores(agreements, models).select(
        "agreement_number", inline(array(marker_structs))
    )
    return scores.withColumn("predicted", col("score") >= 0.5)


def _cross_validated_scores(agreements: DataFrame) -> DataFrame:
    """Add out-of-fold `<marker>_score` columns using two-fold cross-validation."""
    in_first_fold = xxhash64("agreement_number") < 0
    fit_tasks = {
        f"{name}_from_{fold}": partial(
            _fit_marker_model, agreements.filter(in_fold), name
        )
        for name in MARKERS
        for fold, in_fold in (("first", in_first_fold), ("second", ~in_first_fold))
    }
    models = dict(
        zip(fit_tasks, run_concurrently(agreements.sparkSession, fit_tasks.values()))
    )
    scores = {
        f"{name}_score": when(in_first_fold, col(f"{name}_from_second")).otherwise(
            col(f"{name}_from_first")
        )
        for name in MARKERS
    }
    return _with_scores(agreements, models).withColumns(scores).drop(*models)


def _model_path(folder: str, name: str) -> str:
    return f"{folder}/marker_models/{name}"
