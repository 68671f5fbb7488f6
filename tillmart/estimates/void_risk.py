"""Predict the probability that a transaction is voided.

Cashier and branch have too high a cardinality for one-hot encoding. Each attribute is instead target-encoded
as its *lift*: the log ratio of observed to expected voids, smoothed towards zero. A logistic regression
is then fitted on the lifts. Training uses out-of-fold lifts, with folds split by date, because target leakage
would otherwise make it overfit to cashiers with few transactions.
"""

import logging
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    bool_and,
    col,
    count,
    count_if,
    hour,
    lit,
    ln,
    pmod,
    struct,
    try_divide,
    unix_date,
    zeroifnull,
)

from tillmart.catalog import Source, open_tables
from tillmart.measures import entries
from tillmart.operators.joins import broadcast_if_few_rows
from tillmart.operators.summing import total
from tillmart.sources.literals import create_small_dataframe
from tillmart.sources.scratch import scratch_folder, temporary_table
from tillmart.sources.store import TableStore
from tillmart.tables import Tables

logger = logging.getLogger(__name__)

ATTRIBUTES = ("cashier", "branch_code", "payment_type", "hour")
FOLDS = 5
# Smoothing pseudocount added to both the observed and the expected voids of each attribute value.
PRIOR_VOIDS = 2.0

_SCORE_COLUMNS = (
    "txn_id",
    "txn_date",
    "branch_code",
    "cashier",
    "is_void",
    "void_risk",
)


def void_risk_scores(
    spark: SparkSession,
    source: Source,
    score_from: date = date(2026, 3, 1),
    model_dir: str | None = None,
) -> DataFrame:
    """Train on transactions before ``score_from``, save the model, and score the rest with the saved model.

    The ROC AUC of the scores is stored alongside the model in the ``evaluation`` table.
    """
    store = TableStore(spark, model_dir or scratch_folder(spark, "void-risk"))
    is_holdout = col("txn_date") >= score_from
    with temporary_table(
        aggregate_transactions(open_tables(spark, source))
    ) as transactions:
        train(transactions.where(~is_holdout), store)
        scores = store.keep(
            "scores",
            score(transactions.where(is_holdout), store).select(*_SCORE_COLUMNS),
        )

    auc = area_under_roc(scores)
    logger.info("area under the ROC curve from %s on: %s", score_from, auc)
    store.write(
        "evaluation",
        create_small_dataframe(
            spark, [(score_from, auc)], "scored_from date, area_under_roc double"
        ),
    )
    return scores


def aggregate_transactions(tables: Tables) -> DataFrame:
    """Return one row per transaction with its first line's attributes. ``is_void`` is true if all lines are void."""
    lines = entries.sales_and_voids(tables).where(entries.is_sale() | col("is_void"))
    lines = lines.withColumn("hour", hour("txn_ts").cast("string")).fillna(
        "", "payment_type"
    )
    first_line = F.min(struct("line_no", "txn_date", *ATTRIBUTES)).alias("first_line")
    transactions = lines.groupBy("txn_id").agg(
        first_line, bool_and("is_void").alias("is_void")
    )
    return transactions.select("txn_id", "first_line.*", "is_void").drop("line_no")


def train(transactions: DataFrame, store: TableStore) -> None:
    """Fit and save the ``lifts`` and the ``regression``. Identical examples are collapsed into one weighted row."""
    fold = pmod(unix_date("txn_date"), lit(FOLDS)).alias("fold")
    grouped = transactions.groupBy(
        fold, *ATTRIBUTES, col("is_void").cast("double").alias("label")
    )
    with (
        temporary_table(
            grouped.agg(count("*").alias("weight"), count_if("is_void").alias("voids"))
        ) as weighted_rows,
        temporary_table(_count_voids_by_attribute(weighted_rows)) as fold_counts,
    ):
        store.write(
            "lifts",
            total(fold_counts, ["attribute", "value"], "voids", "expected").withColumn(
                "lift", _lift()
            ),
        )
        value_window = Window.partitionBy("attribute", "value")
        out_of_fold = {
            name: F.sum(name).over(value_window) - col(name)
            for name in ("voids", "expected")
        }
        examples = _with_features(
            weighted_rows,
            fold_counts.withColumns(out_of_fold).withColumn("lift", _lift()),
            "fold",
        )
        _fit(examples).write().overwrite().save(f"{store.root}/regression")


def score(transactions: DataFrame, store: TableStore) -> DataFrame:
    """Add ``void_risk`` using the saved model. Unseen attribute values get a neutral lift of zero."""
    model = LogisticRegressionModel.load(f"{store.root}/regression")
    scored = model.transform(_with_features(transactions, store.read("lifts")))
    return scored.select(
        *transactions.columns, vector_to_array(col("probability"))[1].alias("void_risk")
    )


def area_under_roc(scores: DataFrame) -> float | None:
    """Return the ROC AUC of the scores, or None unless both classes are present."""
    if scores.select("is_void").distinct().count() < 2:
        return None
    labelled = scores.withColumn("label", col("is_void").cast("double"))
    return BinaryClassificationEvaluator(
        rawPredictionCol="void_risk", numBins=0
    ).evaluate(labelled)


def _count_voids_by_attribute(weighted_rows: DataFrame) -> DataFrame:
    """Sum observed ``voids`` and ``expected`` voids by attribute, value and fold."""
    void_rate = weighted_rows.agg(try_divide(F.sum("voids"), F.sum("weight"))).scalar()
    id_columns = ["fold", "voids", (col("weight") * void_rate).alias("expected")]
    unpivoted = weighted_rows.unpivot(id_columns, ATTRIBUTES, "attribute", "value")
    return total(unpivoted, ["attribute", "value", "fold"], "voids", "expected")


def _fit(examples: DataFrame) -> LogisticRegressionModel:
    """Fit the regression, adding one zero-lift example per class so the fit is defined even without any voids."""
    zero_vector = array_to_vector(array_repeat(lit(0.0), len(ATTRIBUTES)))
    synthetic = examples.sparkSession.range(2, numPartitions=1).select(
        zero_vector, col("id").cast("double"), lit(1)
    )
    regression = LogisticRegression(weightCol="weight", regParam=1e-4)
    return regression.fit(
        examples.select("features", "label", "weight").union(synthetic)
    )


def _lift() -> Column:
    return ln((col("voids") + PRIOR_VOIDS) / (col("expected") + PRIOR_VOIDS))


def _with_features(rows: DataFrame, lifts: DataFrame, *join_keys: str) -> DataFrame:
    for name in ATTRIBUTES:
        lookup = (
            lifts.where(col("attribute") == name)
            .select(*join_keys, "value", "lift")
            .toDF(*join_keys, name, f"{name}_lift")
        )
        rows = rows.join(broadcast_if_few_rows(lookup), [*join_keys, name], "left")
    features = array(*(zeroifnull(f"{name}_lift") for name in ATTRIBUTES))
    return rows.withColumn("features", array_to_vector(features))
