"""Classification of IP addresses as malicious or benign based on their login behaviour."""

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, exp, expr, lit, when

from logwarden.functions.fields import FAIL, SUCCESS, has_status
from logwarden.functions.frames import literal_rows
from logwarden.operators.labels import get_ip_labels
from logwarden.scratch import materialize_with_metrics, resolve_output_folder, save
from logwarden.sources.tables import Source, read_table

log = logging.getLogger(__name__)

# Hold out one in N labelled addresses as the test set.
TEST_SPLIT_MODULUS = 5

# Per-address features, aggregated from per-account login, failure and success counts.
FEATURES = {
    "fail_share": "sum(fails) / sum(logins)",
    "fail_odds": "ln((sum(fails) + 1) / (sum(successes) + 1))",
    "volume": "ln(sum(logins))",
    "accounts": "log1p(count(user_id))",
    "accounts_never_entered": "log1p(count_if(fails > 0 AND successes = 0))",
    "accounts_entered": "log1p(count_if(successes > 0))",
    "persistence": "log1p(max(fails))",
}

MODEL_SCHEMA = "intercept double, weights map<string, double>"
METRICS_SCHEMA = (
    "test_attackers bigint, test_harmless bigint, auc double, fail_share_auc double"
)


def attack_address_model(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Train on analyst labels and score every address from 0 (benign) to 1 (malicious).

    Writes the fitted parameters to ``model``, and test metrics for the model and a failure-rate
    baseline to ``quality``. If the training set lacks either class, the score falls back to the
    failure rate and the model is saved with null weights.
    """
    folder = resolve_output_folder(spark, output)
    dataset_split = (
        when(col("label").isNull(), "unlabelled")
        .when(col("first_review_id") % TEST_SPLIT_MODULUS == 0, "test")
        .otherwise("train")
    )
    labels = get_ip_labels(read_table(spark, source, "ip_reviews"))
    addresses, class_counts = materialize_with_metrics(
        build_address_features(spark, source)
        .join(labels, "ip", "left")
        .withColumn("role", dataset_split),
        **{
            f"{split}_{class_name}": expr(
                f"count_if(role = '{split}' AND label = {label})"
            )
            for split in ("train", "test")
            for label, class_name in enumerate(("harmless", "attackers"))
        },
    )
    model_params = {}
    if class_counts["train_attackers"] and class_counts["train_harmless"]:
        model_params = _fit(addresses.filter("role = 'train'"))
    else:
        log.warning(
            "too few verdicts to learn from; scoring addresses by their fail share"
        )
    save(literal_rows(spark, [model_params], MODEL_SCHEMA), f"{folder}/model")
    scored = _score_addresses(addresses, **model_params)
    _write_evaluation_metrics(
        scored.filter("role = 'test'"), class_counts, f"{folder}/quality"
    )
    return scored.select("ip", "role", "label", "score")


def attack_address_scores(spark: SparkSession, source: Source, model: str) -> DataFrame:
    """Score the addresses in the source's logins using a previously saved model."""
    model_params = spark.read.schema(MODEL_SCHEMA).parquet(str(model)).first().asDict()
    return _score_addresses(
        build_address_features(spark, source), **model_params
    ).select("ip", "score")


def build_address_features(spark: SparkSession, source: Source) -> DataFrame:
    """Compute :data:`FEATURES` for each address in the ``logins`` table."""
    return (
        read_table(spark, source, "logins", "ip")
        .groupBy("ip", "user_id")
        .agg(
            count("*").alias("logins"),
            count_if(has_status(FAIL)).alias("fails"),
            count_if(has_status(SUCCESS)).alias("successes"),
        )
        .groupBy("ip")
        .agg(*[expr(expression).alias(name) for name, expression in FEATURES.items()])
    )


def _fit(train_df: DataFrame) -> dict:
    assembled_df = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(train_df)
    model = LogisticRegression(regParam=0.01, tol=1e-4).fit(assembled_df)
    return {
        "intercept": model.intercept,
        "weights": dict(zip(FEATURES, model.coefficients.tolist())),
    }


def _score_addresses(
    addresses: DataFrame, intercept: float | None = None, weights: dict | None = None
) -> DataFrame:
    """Add ``score`` as a column expression, so tasks need neither the model nor feature vectors."""
    if weights is None:
        return addresses.withColumn("score", col("fail_share"))
    terms = [col(name) * weight for name, weight in weights.items()]
    return addresses.withColumn("score", 1 / (1 + exp(-sum(terms, lit(intercept)))))


def _write_evaluation_metrics(
    test_df: DataFrame, class_counts: dict, path: str
) -> None:
    """Write test set metrics. ROC AUC values are null unless the test set contains both classes."""
    metrics = {name: class_counts[name] for name in ("test_attackers", "test_harmless")}
    if all(metrics.values()):
        for name, score_col in (("auc", "score"), ("fail_share_auc", "fail_share")):
            metrics[name] = BinaryClassificationEvaluator(
                rawPredictionCol=score_col
            ).evaluate(test_df)
    log.info("address model on the held-out addresses: %s", metrics)
    save(literal_rows(test_df.sparkSession, [metrics], METRICS_SCHEMA), path)
