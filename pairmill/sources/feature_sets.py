"""Read and write train and test sets with `example_id`, `features` and `label` columns."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from pairmill.execution import run_concurrently
from pairmill.functions.vectors import with_ml_vectors
from pairmill.sources.tables import write_table
from pairmill.workspace import temporary_stages


def read_examples(spark: SparkSession, path: str) -> DataFrame:
    """Read a feature set, deriving a missing `example_id` column from file path and row index."""
    examples = spark.read.parquet(path)
    if "example_id" not in examples.columns:
        surrogate_key = xxhash64("_metadata.file_path", "_metadata.row_index")
        examples = examples.withColumn("example_id", surrogate_key)
    return examples.withColumn("label", col("label").cast("int"))


@dataclass(frozen=True)
class FeatureFolder:
    """A directory containing a train set, a test set and the feature model that produced them."""

    path: str
    train_name: str = "train"
    test_name: str = "test"

    @classmethod
    def of_tables(cls, data_dir: str) -> FeatureFolder:
        """Create a `FeatureFolder` for the train and test tables in `data_dir`."""
        return cls(data_dir, "train_features.parquet", "test_features.parquet")

    @property
    def train_path(self) -> str:
        return f"{self.path}/{self.train_name}"

    @property
    def test_path(self) -> str:
        return f"{self.path}/{self.test_name}"

    @property
    def model_path(self) -> str:
        return f"{self.path}/feature_model"

    def read_train(self, spark: SparkSession) -> DataFrame:
        return read_examples(spark, self.train_path)

    def read_test(self, spark: SparkSession) -> DataFrame:
        return read_examples(spark, self.test_path)

    def read_both(self, spark: SparkSession) -> DataFrame:
        """Return the union of the train and test sets, tagged with a `split` column."""
        train = self.read_train(spark).withColumn("split", lit("train"))
        return train.unionByName(self.read_test(spark).withColumn("split", lit("test")))

    @temporary_stages()
    def write(self, train: DataFrame, test: DataFrame) -> None:
        """Write both sets with MLlib vectors, overwriting existing output."""
        run_concurrently(
            train.sparkSession,
            lambda: write_table(with_ml_vectors(train), self.train_path),
            lambda: write_table(with_ml_vectors(test), self.test_path),
        )
