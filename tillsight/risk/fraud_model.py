"""Train a fraud probability model and evaluate it against the rule-based risk score.

The model is a logistic regression with the stored risk score as its main feature. All other
coefficients are regularised towards zero, so with few fraud examples it ranks payments much like
the score, and diverges only where the training data supports it.
"""

from collections.abc import Sequence
from datetime import date
from itertools import compress

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, to_date, trunc, when

from tillsight.functions.flags import is_approved, is_fraud, sum_if
from tillsight.model import (
    CUSTOMER_CATEGORIES,
    HIGH_VELOCITY_THRESHOLD,
    MERCHANT_CATEGORIES,
    PAYMENT_CATEGORIES,
    REPORTING_YEAR,
)
from tillsight.operators.auc import exact_auc
from tillsight.operators.reshape import union_with_label
from tillsight.plans.enrichment import join_merchants_and_customers
from tillsight.session import run_concurrently
from tillsight.sources.scratch import materialize
from tillsight.sources.sinks import require_safe_to_overwrite, write_table
from tillsight.sources.tables import Warehouse

TRAINING_CUTOFF = date(REPORTING_YEAR, 10, 1)
BACKTEST_QUARTERS = tuple(date(REPORTING_YEAR, month, 1) for month in (4, 7, 10))

# L2 penalty over the full training set: a normal prior with standard deviation 0.25 per weight.
PRIOR_PRECISION = 16.0

_CATEGORIES = {
    "payment_method": PAYMENT_CATEGORIES["payment_method"],
    "authentication_result": PAYMENT_CATEGORIES["authentication_result"],
    "industry": MERCHANT_CATEGORIES["industry"],
    "risk_category": MERCHANT_CATEGORIES["risk_category"],
    "customer_segment": CUSTOMER_CATEGORIES["customer_segment"],
}
# Unknown categories and nulls are encoded as all zeros.
_INDICATORS = {
    "new_device": "is_new_device = 1",
    "new_customer": "is_new_customer = 1",
    "cross_border": "is_cross_border = 1",
    "country_mismatch": "country_mismatch_flag = 1",
    "high_velocity": f"velocity_1h >= {HIGH_VELOCITY_THRESHOLD}",
    "past_chargebacks": "historical_chargebacks > 0",
    "amount_over_100": "amount > 100",
    "amount_over_500": "amount > 500",
    **{
        f"{column}_{value.lower().replace(' ', '_')}": f"{column} = '{value}'"
        for column, values in _CATEGORIES.items()
        for value in values
    },
}
FEATURES = {
    # Left on its 0-100 scale so that regularisation has little effect on its coefficient.
    "rule_score": "least(greatest(risk_score, 0), 100)",
    **{name: f"if({condition}, 1, 0)" for name, condition in _INDICATORS.items()},
}


def get_labelled_payments(warehouse: Warehouse) -> DataFrame:
    """Return approved payments with a valid fraud label, left-joined to merchants and customers."""
    labelled = warehouse.payments.filter(
        is_approved() & col("confirmed_fraud").isin(0, 1)
    )
    return join_merchants_and_customers(
        labelled, warehouse.merchants, warehouse.customers, "left"
    )


def _is_before(cutoff: date) -> Column:
    return col("transaction_timestamp") < lit(cutoff).cast("timestamp_ntz")


def _count_payments_if(condition: Column) -> Column:
    return sum_if(condition, "count")


def _build_feature_transformer() -> SQLTransformer:
    features_sql = ", ".join(f"{expr} AS {name}" for name, expr in FEATURES.items())
    return SQLTransformer(statement=f"SELECT *, {features_sql} FROM __THIS__")


def count_feature_patterns(labelled: DataFrame, *group_cols: Column) -> DataFrame:
    """Count payments by distinct feature vector and label.

    All features are discrete, so fitting these weighted rows gives the same model as fitting the
    individual payments, while the solver iterates over a table of bounded size.
    """
    pattern_counts = (
        _build_feature_transformer()
        .transform(labelled)
        .groupBy(*group_cols, *FEATURES, "confirmed_fraud")
        .count()
    )
    return materialize(pattern_counts, "feature-patterns")


def fit(pattern_counts: DataFrame) -> PipelineModel:
    """Fit the model on the output of ``count_feature_patterns``.

    Falls back to a constant probability if either class is missing or no feature varies.
    """
    fraud_count, legitimate_count, *has_variance = pattern_counts.agg(
        _count_payments_if(is_fraud()),
        _count_payments_if(~is_fraud()),
        *[F.expr(f"min({name}) < max({name})") for name in FEATURES],
    ).first()
    # Drop zero-variance features: they are uninformative and would make the system singular.
    feature_cols = list(compress(FEATURES, has_variance))
    if not (fraud_count and legitimate_count and feature_cols):
        fraud_rate = fraud_count / max(fraud_count + legitimate_count, 1)
        constant_sql = (
            f"SELECT *, double({fraud_rate}) AS fraud_probability FROM __THIS__"
        )
        return PipelineModel([SQLTransformer(statement=constant_sql)])

    assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
    regression = GeneralizedLinearRegression(
        family="binomial",
        labelCol="confirmed_fraud",
        weightCol="count",
        predictionCol="fraud_probability",
        # This solver scales the penalty by the summed label variance, so divide it out here.
        regParam=PRIOR_PRECISION * (1 / fraud_count + 1 / legitimate_count),
        tol=1e-4,
    )
    return PipelineModel(
        [
            _build_feature_transformer(),
            assembler,
            regression.fit(assembler.transform(pattern_counts)),
        ]
    )


def train_and_score(
    warehouse: Warehouse, target: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Train on payments before ``cutoff``, save the model and score payments from that date on."""
    labelled = get_labelled_payments(warehouse)
    model_path = f"{target}/fraud_model"
    require_safe_to_overwrite(
        labelled.sparkSession, model_path, own_names="metadata|stages"
    )
    fit(
        count_feature_patterns(labelled.filter(_is_before(cutoff)))
    ).write().overwrite().save(model_path)

    predictions = PipelineModel.load(model_path).transform(
        labelled.filter(~_is_before(cutoff))
    )
    scores = predictions.select("payment_id", "confirmed_fraud", "fraud_probability")
    return write_table(scores, f"{target}/fraud_scores")


def backtest(
    warehouse: Warehouse, target: str, quarters: Sequence[date] = BACKTEST_QUARTERS
) -> DataFrame:
    """Score each quarter with a model trained only on earlier payments, and write the scores.

    ``quarters`` holds calendar quarter start dates. The result compares each model's AUC with
    that of the stored risk score.
    """
    spark = warehouse.payments.sparkSession
    quarter = trunc(to_date("transaction_timestamp"), "quarter")
    labelled = get_labelled_payments(warehouse)
    pattern_counts = count_feature_patterns(labelled, quarter.alias("quarter"))

    def train_and_score_fold(start: date) -> DataFrame:
        model = fit(pattern_counts.filter(col("quarter") < start))
        predictions = model.transform(
            labelled.filter(~_is_before(start) & (quarter == start))
        )
        return predictions.select(
            "payment_id", "confirmed_fraud", "risk_score", "fraud_probability"
        )

    scores = write_table(
        union_with_label(
            run_concurrently(spark, train_and_score_fold, quarters), "quarter_start"
        ),
        f"{target}/backtest_scores",
        "quarter_start",
        rebalance=False,
    )
    score_cols = ["risk_score", "fraud_probability"]
    unpivoted = scores.unpivot(
        ["quarter_start", "confirmed_fraud"], score_cols, "scorer", "score"
    )
    aucs = exact_auc(unpivoted, ["quarter_start", "scorer"], "score", is_fraud())
    aucs = aucs.groupBy("quarter_start").pivot("scorer", score_cols).max("auc")

    has_both_classes = F.expr("train_frauds > 0 AND train_frauds < train_rows")
    fold_sizes = _compute_fold_sizes(pattern_counts, quarters)
    return fold_sizes.join(aucs, "quarter_start", "left").select(
        *fold_sizes.columns,
        col("risk_score").alias("baseline_auc"),
        when(has_both_classes, col("fraud_probability")).alias("model_auc"),
    )


def _compute_fold_sizes(
    pattern_counts: DataFrame, quarters: Sequence[date]
) -> DataFrame:
    def build_fold_counts(start: date) -> Column:
        is_train = col("quarter") < start
        is_test = col("quarter") == start
        return struct(
            lit(start).alias("quarter_start"),
            _count_payments_if(is_train).alias("train_rows"),
            _count_payments_if(is_train & is_fraud()).alias("train_frauds"),
            _count_payments_if(is_test).alias("test_rows"),
            _count_payments_if(is_test & is_fraud()).alias("test_frauds"),
        )

    return pattern_counts.agg(
        array(*map(build_fold_counts, quarters)).alias("folds")
    ).select(inline("folds"))
