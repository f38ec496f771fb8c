"""City-wide MLlib gradient-boosted tree model that predicts each zone's next demand ratio."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession

from zonecast.errors import MissingInputError
from zonecast.schemas import LABEL_COLUMN, MODEL_FEATURES, PANEL_KEY
from zonecast.session import checkpoint
from zonecast.sources import files

# Boosting runs a Spark job per tree level, so its tasks should be neither too small nor too large.
_FEWEST_ROWS_PER_TASK = 30_000
_MAX_ROWS_PER_TASK = 2_000_000
_DEFAULT_NUM_TASKS = 256


@dataclass(frozen=True)
class Boosting:
    """Training hyperparameters. Override ``regressor`` to train with another Spark estimator."""

    trees: int = 100
    depth: int = 6
    learning_rate: float = 0.1
    seed: int = 42
    # Maximum bins per feature, which determines how finely a tree can split the long tail of a ratio.
    bins: int = 256

    def regressor(self) -> Estimator:
        return GBTRegressor(
            labelCol=LABEL_COLUMN,
            lossType="squared",
            maxIter=self.trees,
            maxDepth=self.depth,
            maxBins=self.bins,
            stepSize=self.learning_rate,
            seed=self.seed,
        )


DEFAULT_BOOSTING = Boosting()
# A smaller model for jobs that retrain repeatedly or only compare models with each other.
COMPACT_BOOSTING = Boosting(trees=25, depth=4)


class Forecaster:
    """A fitted model and its ordered feature names."""

    def __init__(self, pipeline: PipelineModel):
        self.pipeline = pipeline
        self._assembler, self._trees = pipeline.stages

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        settings: Boosting = DEFAULT_BOOSTING,
        features: Sequence[str] = MODEL_FEATURES,
    ) -> Self:
        """Fit on all ``rows``. The input is read twice, so it should be stored or checkpointed."""
        row_count = rows.count()
        if row_count == 0:
            raise MissingInputError(
                "There are no complete rows to train on; check the cutoff and the weather period"
            )
        num_partitions = min(
            max(_DEFAULT_NUM_TASKS, math.ceil(row_count / _MAX_ROWS_PER_TASK)),
            math.ceil(row_count / _FEWEST_ROWS_PER_TASK),
        )
        # MLlib picks split points from a seeded sample of each partition, so deterministic partitioning makes the fit
        # reproducible on any cluster. It also rejects infinities; clipping them is safe because trees only use ordering.
        partitioned_df = rows.repartition(
            num_partitions, *PANEL_KEY
        ).sortWithinPartitions(*PANEL_KEY)
        clipped_df = partitioned_df.selectExpr(
            LABEL_COLUMN,
            *(f"least(greatest({name}, -1e300), 1e300) AS {name}" for name in features),
        )
        assembler = VectorAssembler(inputCols=list(features), outputCol="features")
        train_df = checkpoint(
            assembler.transform(clipped_df).select("features", LABEL_COLUMN)
        )
        return cls(PipelineModel([assembler, settings.regressor().fit(train_df)]))

    @classmethod
    def is_saved(cls, spark: SparkSession, model_dir: str) -> bool:
        return files.exists(spark, cls._card_path(model_dir))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        if not cls.is_saved(spark, model_dir):
            raise MissingInputError(
                f"No saved model in {model_dir}; run the train job first"
            )
        return cls(PipelineModel.load(f"{model_dir}/pipeline"))

    def save(self, model_dir: str, **metadata) -> None:
        """Save the model, overwriting any existing one. The model card is written last as a commit marker."""
        spark = SparkSession.active()
        path = f"{model_dir}/pipeline"
        files.check_safe_to_overwrite(spark, path, r"metadata|stages|card\.json")
        self.pipeline.write().overwrite().save(path)
        settings = {
            p.name: value
            for p, value in self._trees.extractParamMap().items()
            if self._trees.isSet(p)
        }
        model_card = {"features": self.features, "settings": settings, **metadata}
        files.publish_record(spark, self._card_path(model_dir), model_card)

    @property
    def features(self) -> list[str]:
        return self._assembler.getInputCols()

    @property
    def tree_count(self) -> int:
        return self._trees.getNumTrees

    def predict(self, rows: DataFrame, output_column: str = "prediction") -> DataFrame:
        """Add a prediction column to a batch or streaming DataFrame that has all the features."""
        return (
            self.pipeline.transform(rows)
            .drop("features")
            .withColumnRenamed("prediction", output_column)
        )

    def mae_by_tree_count(self, rows: DataFrame) -> list[float]:
        """Return the MAE after each boosting iteration, computed in a single pass."""
        return list(
            self._trees.evaluateEachIteration(
                self._assembler.transform(rows), "absolute"
            )
        )

    @staticmethod
    def _card_path(model_dir: str) -> str:
        return f"{model_dir}/pipeline/card.json"
