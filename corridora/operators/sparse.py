"""Iterative sparse matrix-vector multiplication."""

import uuid
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corridora.session import checkpoint, compute_task_count

ENTRIES_PER_TASK = 250_000

_MIN_ENTRIES_PER_TASK = 5_000


def create_iteration_session(
    entries: DataFrame, entries_per_task: int = ENTRIES_PER_TASK
) -> SparkSession:
    """Create a session on the same SparkContext that runs chained multiplications as one job.

    Adaptive query execution is disabled: every iteration has the same plan and
    :class:`SparseMatrix` handles skew itself, so replanning after each shuffle only adds overhead.
    The caller's session configuration is unchanged.
    """
    session = entries.sparkSession.newSession()
    cores = session.sparkContext.defaultParallelism
    num_tasks = compute_task_count(
        entries.count(), cores, _MIN_ENTRIES_PER_TASK, entries_per_task
    )
    session.conf.set("spark.sql.shuffle.partitions", num_tasks)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.codegen.useIdInClassName", False)
    session.conf.set("spark.sql.constraintPropagation.enabled", False)
    return session


def rebind_to_session(session: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind ``df`` to another session on the same SparkContext via a global temp view."""
    view_name = f"moved_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)


class SparseMatrix:
    """A sparse matrix of ``(source, target, weight)`` entries, cached within a ``with`` block.

    Use with a session from :func:`create_iteration_session`. The entries are partitioned once by
    join key, so each multiplication shuffles only the vector side of the join. Skewed sources
    (too many entries for one task) are salted into shards, and their vector value is replicated
    to each shard. There are fewer skewed sources than tasks, so they are safe to broadcast.
    """

    def __init__(
        self,
        session: SparkSession,
        entries: DataFrame,
        entries_per_task: int = ENTRIES_PER_TASK,
    ):
        entries = checkpoint(entries.toDF("place", "target", "weight"))
        shard_count = (
            F.ceil(F.count("*") / entries_per_task).cast("int").alias("shards")
        )
        skewed_keys = checkpoint(
            entries.groupBy("place").agg(shard_count).where("shards > 1")
        )
        self._crowded = None if skewed_keys.isEmpty() else F.broadcast(skewed_keys)
        self._keys = ["place"]
        entries = rebind_to_session(session, entries)
        if self._crowded is not None:
            self._keys.append("shard")
            shard_id = F.pmod(F.xxhash64("target"), F.col("shards")).cast("int")
            entries = (
                self._with_shards(entries).withColumn("shard", shard_id).drop("shards")
            )
        self._entries = entries.repartition(*self._keys)

    def __enter__(self) -> Self:
        self._entries.persist()
        return self

    def __exit__(self, *_) -> None:
        self._entries.unpersist()

    def times(self, vector: DataFrame, agg_expr: Column) -> DataFrame:
        """Join a ``(place, value)`` vector to the entries and aggregate ``agg_expr`` per target.

        ``agg_expr`` can reference ``place``, ``value``, ``target`` and ``weight``.
        """
        if self._crowded is not None:
            shard_ids = F.sequence(F.lit(0), F.col("shards") - 1)
            vector = self._with_shards(vector).withColumn("shard", F.explode(shard_ids))
        joined = self._entries.join(vector.hint("shuffle_hash"), self._keys)
        return joined.groupBy(F.expr("target AS place")).agg(agg_expr)

    def _with_shards(self, df: DataFrame) -> DataFrame:
        return df.join(self._crowded, "place", "left").fillna({"shards": 1})
