"""An exactly-once, append-only sink for ``foreachBatch``.

Every micro-batch writes each of its outputs to a new folder named with the batch id and
a fresh token, then records the batch as committed by writing ``_commits/<batch id>/<token>``.
A batch replayed after a restart finds its commit and writes nothing; a batch that
failed half-way left only uncommitted folders, which readers ignore.  Nothing is ever
deleted or overwritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quire.session import finished_attempts, finished_step


class CommittedBatches:
    """Outputs of a streaming query, committed batch by batch under ``path``."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def _commit_path(self, batch_id: int) -> str:
        return f"{self.path}/_commits/{batch_id:012d}"

    def write(self, batch_id: int, outputs: dict[str, DataFrame]) -> None:
        """Write ``outputs`` (name -> rows) for ``batch_id`` unless already committed."""
        first = next(iter(outputs.values()))
        spark = first.sparkSession
        if finished_step(spark, self._commit_path(batch_id)):
            return
        token = uuid.uuid4().hex
        for name, df in outputs.items():
            df.write.parquet(f"{self.path}/{name}/batch-{batch_id:012d}-{token}")
        spark.createDataFrame([(batch_id, token)], "batch_id long, token string").coalesce(1).write.json(
            f"{self._commit_path(batch_id)}/{token}"
        )

    def committed(self, spark: SparkSession) -> list[tuple[int, str]]:
        """``(batch_id, token)`` of every committed batch, from one listing of the commits."""
        first: dict[int, str] = {}
        for folder in finished_attempts(spark, f"{self.path}/_commits/*/*"):
            batch, token = folder.rsplit("/", 2)[1:]
            first.setdefault(int(batch), token)
        return sorted(first.items())

    def read(self, spark: SparkSession, name: str, schema: StructType) -> DataFrame:
        """All committed rows of output ``name``, with their ``_batch`` id."""
        paths = [f"{self.path}/{name}/batch-{b:012d}-{t}" for b, t in self.committed(spark)]
        if not paths:
            return spark.createDataFrame([], schema).withColumn("_batch", F.lit(None).cast("long"))
        df = spark.read.schema(schema).parquet(*paths)
        return df.withColumn(
            "_batch", F.regexp_extract(F.input_file_name(), r"batch-([0-9]+)-", 1).cast("long")
        )


def latest_per_key(changes: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """The row of the highest ``_batch`` per key: the current state of an update-mode log."""
    best = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("_batch")).alias("_v"))
    return best.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])
