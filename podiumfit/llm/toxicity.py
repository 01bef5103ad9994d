"""Scores texts for toxicity with gradient-boosted trees over dense features, calibrated by isotonic regression."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, pmod, when, xxhash64

from podiumfit.functions.names import column, unique_column_name
from podiumfit.llm.batches import map_texts
from podiumfit.llm.expressions import null_to_empty
from podiumfit.llm.toxicity_features import Lexicon, dense_features
from podiumfit.llm.toxicity_lexicon import N_FOLDS, build_lexicon, find_candidates
from podiumfit.sources.inline import inline_table
from podiumfit.sources.workspace import materialize

THRESHOLD = 0.7
MAX_TRAINING_ROWS = 20_000

_EXAMPLES_PER_TASK = 2000
_GBT_PARAMS = {
    "maxIter": 12,
    "maxDepth": 3,
    "stepSize": 0.3,
    "maxBins": 64,
    "minInstancesPerNode": 3,
    "seed": 1,
}


def _extract_features(text: Column, lexicon: Lexicon) -> Column:
    return array_to_vector(
        map_texts(text, lambda: partial(dense_features, lexicon), "array<double>")
    )


def _add_tree_probability(
    gbt: GBTClassificationModel, df: DataFrame, features_col: str, prob_col: str
) -> DataFrame:
    params = {gbt.featuresCol: features_col, gbt.probabilityCol: prob_col}
    params |= {gbt.rawPredictionCol: "", gbt.predictionCol: ""}
    return gbt.transform(df, params).withColumn(
        prob_col, vector_to_array(col(prob_col))[1]
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, GBT classifier and calibration model. Predicts ``base_rate`` unless trained on both classes."""

    base_rate: float
    lexicon: Lexicon = field(default_factory=dict)
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(
        self, docs: DataFrame, text_column: str = "text", score_column: str = "score"
    ) -> DataFrame:
        """Add the toxicity probability of each full text, in one pass without a shuffle.

        Null text is scored as empty. Scores depend only on the text, so equal texts tie. Duplicate rows are preserved.
        """
        if self.trees is None:
            return docs.withColumn(score_column, lit(self.base_rate))
        features_col, prob_col, pred_col = (
            unique_column_name(name, docs) for name in ("features", "vote", "score")
        )
        features_df = docs.withColumn(
            features_col, _extract_features(column(text_column), self.lexicon)
        )
        params = {
            self.calibration.featuresCol: prob_col,
            self.calibration.predictionCol: pred_col,
        }
        scored = self.calibration.transform(
            _add_tree_probability(self.trees, features_df, features_col, prob_col),
            params,
        )
        return scored.withColumn(score_column, col(pred_col)).drop(
            features_col, prob_col, pred_col
        )

    def drop_toxic(
        self, docs: DataFrame, text_column: str = "text", threshold: float = THRESHOLD
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, preserving the input schema."""
        score_column = unique_column_name("toxicity", docs)
        return (
            self.score(docs, text_column, score_column)
            .filter(col(score_column) < threshold)
            .drop(score_column)
        )


def _sample_training_examples(
    texts: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` distinct labelled texts, broadcasting their ids to avoid shuffling the corpus."""
    deduped_labels = labels.dropna().groupBy("key").agg(F.max("label").alias("label"))
    matched_labels = deduped_labels.join(
        texts.select("key").distinct(), "key", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(xxhash64("key"), "key").limit(max_rows)
    examples = (
        texts.join(broadcast(sampled_labels), "key")
        .groupBy("text")
        .agg(F.max("label").alias("label"))
    )
    return examples.withColumn("example", xxhash64("text")).coalesce(
        -(-max_rows // _EXAMPLES_PER_TASK)
    )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    *,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> ToxicityModel:
    """Train on the documents of up to ``max_training_rows`` labelled ids, sampled by hash.

    Labels with a null id or value, or no matching document, are ignored. Texts are deduplicated and count as toxic if
    any of their labels is. Features come from out-of-fold lexicons, so the classifier sees how the lexicon behaves
    on unseen text. One fold is held out from classifier training to calibrate its probabilities.
    """
    key = column(id_column).alias("key")
    texts = docs.select(
        key, null_to_empty(column(text_column).cast("string")).alias("text")
    )
    labels = labels.select(
        key, (column(label_column).cast("double") > 0).cast("double").alias("label")
    )
    examples = materialize(_sample_training_examples(texts, labels, max_training_rows))
    fold = pmod("example", lit(N_FOLDS))
    base_rate, train_positive_rate = examples.agg(
        avg("label"), avg(when(fold > 0, col("label")))
    ).first()
    if train_positive_rate in (None, 0, 1):
        return ToxicityModel(base_rate or 0.0)

    candidates = find_candidates(examples)

    def featurize_fold(fold_id: int) -> DataFrame:
        features = _extract_features(
            col("text"), build_lexicon(candidates, without_fold=fold_id)
        )
        return examples.filter(fold == fold_id).select(
            "example", "label", features.alias("features")
        )

    # Feature rows are small, so use one sorted partition to make training independent of the input partitioning.
    folds = reduce(DataFrame.union, map(featurize_fold, range(N_FOLDS)))
    features_df = materialize(folds.repartition(1).sortWithinPartitions("example"))
    gbt = GBTClassifier(**_GBT_PARAMS).fit(features_df.filter(fold > 0))
    holdout_probs = _add_tree_probability(
        gbt, features_df.filter(fold == 0), "features", "vote"
    ).select("vote", "label")
    # Two anchor points let the calibration curve span 0 to 1 even if the held-out fold is missing a class.
    anchors = inline_table(
        docs.sparkSession, [(0.0, 0.0), (1.0, 1.0)], "vote double, label double"
    )
    calibration = IsotonicRegression(featuresCol="vote").fit(
        holdout_probs.union(anchors)
    )
    return ToxicityModel(base_rate, build_lexicon(candidates), gbt, calibration)
