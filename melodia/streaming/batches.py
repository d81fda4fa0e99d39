"""Exactly-once publication of micro-batch results.

``foreachBatch`` may run a batch again after a failure.  ``BatchLog`` writes each
batch's output to a fresh folder and then commits it by an empty marker file of the
same name; a replayed batch that is committed is skipped, and readers only see
committed output.  Nothing is ever overwritten or deleted, so a crash between the
write and the marker leaves an unreferenced folder, never a half-visible batch.

A stream may run for years, so whenever ``FAN`` outputs of one level have gathered,
they are merged into one of the next level.  Readers take the merged ones: their
number grows with the logarithm of the number of batches, and each row is
rewritten as rarely.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

FAN = 16


class Output(NamedTuple):
    """Committed rows of the batches ``first`` to ``last``."""

    first: int
    last: int
    level: int
    name: str


class BatchLog:
    """The log in ``folder``; without ``merge`` only its latest output should be read."""

    def __init__(self, spark: SparkSession, folder: str, merge: bool = True):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.merge = merge
        self._Path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _all(self) -> list[Output]:
        """Everything committed, wide outputs before those merged into them."""
        commits = self._Path(f"{self.folder}/_commits")
        if not self._fs.exists(commits):
            return []
        names = [status.getPath().getName() for status in self._fs.listStatus(commits)]
        found = [Output(*map(int, name.split("-")[:3]), name) for name in names]
        return sorted(found, key=lambda o: (o.first, -o.last, -o.level, o.name))

    def committed(self) -> list[Output]:
        """The fewest outputs that hold every committed batch once, in batch order."""
        out: list[Output] = []
        for output in self._all():
            if not out or output.last > out[-1].last:
                out.append(output)
        return out

    def is_committed(self, batch_id: int) -> bool:
        return any(o.first <= batch_id <= o.last for o in self.committed())

    def _write(self, df: DataFrame, first: int, last: int, level: int) -> None:
        name = f"{first:012d}-{last:012d}-{level}-{uuid.uuid4().hex}"
        df.write.parquet(f"{self.folder}/data/{name}")
        self._fs.create(self._Path(f"{self.folder}/_commits/{name}"), False).close()

    def write_once(self, df: DataFrame, batch_id: int) -> bool:
        """Write ``df`` as the output of ``batch_id`` unless that batch is committed."""
        if self.is_committed(batch_id):
            return False
        self._write(df.withColumn("batch_id", F.lit(batch_id).cast("bigint")), batch_id, batch_id, 0)
        level = 0
        while self.merge and len(full := [o for o in self.committed() if o.level == level]) >= FAN:
            schema = self.spark.read.parquet(f"{self.folder}/data/{full[-1].name}").schema
            self._write(self._read(full, schema), full[0].first, full[-1].last, level + 1)
            level += 1
        return True

    def _read(self, outputs: list[Output], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*[f"{self.folder}/data/{o.name}" for o in outputs])

    def read(self, schema: StructType | str) -> DataFrame:
        """All committed rows with their ``batch_id`` (an empty frame if there are none)."""
        fields = StructType.fromDDL(schema).fields if isinstance(schema, str) else schema.fields
        whole = StructType([*fields]).add("batch_id", LongType())
        outputs = self.committed()
        return self._read(outputs, whole) if outputs else self.spark.createDataFrame([], whole)

    def latest(self, schema: StructType | str) -> DataFrame | None:
        """The output of the last committed batch, or None."""
        single = [o for o in self._all() if o.level == 0]
        if not single:
            return None
        return self.spark.read.schema(schema).parquet(f"{self.folder}/data/{single[-1].name}")
