"""Pack documents into training sequences, splitting only those that exceed the capacity.

Only the piece count per length is collected to the driver. The packing plan built from those counts
maps each (length, rank) pair to a position and is joined back to the pieces.
"""

from collections import Counter

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corridora.functions.columns import column, build_struct
from corridora.llm.packing_plan import Layout, plan_layouts
from corridora.llm.tokens import ID_TYPE
from corridora.session import materialize_to_disk

CAPACITY = 1024

_POSITION_COLUMNS = ("sequence_id", "offset")
_PIECES_PER_SALT = 1_000_000


def split_into_pieces(encoded_df: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Split ``ids`` into rows of ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    Only documents longer than ``capacity`` are split. Every piece after the first is full length.
    """
    width = ID_TYPE.itemsize
    num_tokens = F.col("tokens")
    piece = F.col("piece")
    last_piece = F.floor((num_tokens - 1) / capacity).cast("int")
    end = num_tokens - (last_piece - piece) * capacity
    start = F.greatest(end - capacity, F.lit(0))
    return (
        encoded_df.select(
            "doc_id", "ids", F.floor(F.octet_length("ids") / width).alias("tokens")
        )
        .withColumn(
            "piece", F.explode(F.when(num_tokens > 0, F.sequence(F.lit(0), last_piece)))
        )
        .select(
            "doc_id",
            "piece",
            start.alias("start"),
            (end - start).alias("length"),
            F.substring("ids", start * width + 1, (end - start) * width).alias("ids"),
        )
    )


def pack_pieces(df: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` in it, leaving no gaps.

    Reads ``doc_id``, ``piece`` and ``length`` and passes other columns through, so drop ``ids``
    first if only the positions are needed. Existing ``sequence_id`` and ``offset`` columns are
    replaced. Every row gets a unique position, including duplicates and rows with a null id, and
    positions do not depend on the input order.
    """
    row_cols = [
        column(name) for name in df.columns if name.lower() not in _POSITION_COLUMNS
    ]
    # Materialize a row id as a tiebreaker so duplicate rows keep their order on task retries.
    row_id = F.monotonically_increasing_id().alias("serial")
    materialized_df = materialize_to_disk(
        df.select("length", F.struct(*row_cols).alias("row"), row_id)
    )
    # Out-of-range lengths share one bucket, so at most capacity + 1 counts are collected.
    length = F.when(F.col("length").between(1, capacity), F.col("length")).otherwise(0)
    counts = dict(materialized_df.groupBy(length).count().collect())
    slots_df = F.broadcast(
        _build_slots(df.sparkSession, plan_layouts(counts, capacity))
    )
    slot_rank = F.col("rank") - F.col("first_rank")
    return (
        _rank_within_length(materialized_df, max(counts.values(), default=0))
        .join(slots_df, "length")
        .where((slot_rank >= 0) & (slot_rank < F.col("sequences") * F.col("pieces")))
        .select(
            "row.*",
            F.expr("first_sequence + (rank - first_rank) DIV pieces").alias(
                "sequence_id"
            ),
            (
                F.col("first_offset") + slot_rank % F.col("pieces") * F.col("length")
            ).alias("offset"),
        )
    )


def assemble_sequences(df: DataFrame) -> DataFrame:
    """Aggregate packed pieces into ``sequence_id``, ``ids`` and ``pieces`` with their offsets."""
    part = build_struct(
        offset="offset", length="length", doc_id="doc_id", piece="piece", ids="ids"
    )
    sequences_df = df.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(part)).alias("parts")
    )
    return sequences_df.select(
        "sequence_id",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.transform("parts", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )


def _rank_within_length(df: DataFrame, max_count: int) -> DataFrame:
    """Add a zero-based rank within each length, salting to spread skewed lengths across tasks."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = 2 * num_partitions + max_count // _PIECES_PER_SALT
    keys = ["length", "salt"]
    salted_df = df.withColumn(
        "salt", F.pmod(F.xxhash64("row.doc_id", "row.piece"), F.lit(num_salts))
    )
    offset = F.sum("count").over(Window.partitionBy("length").orderBy("salt")) - F.col(
        "count"
    )
    offsets_df = salted_df.groupBy(*keys).count().select(*keys, offset.alias("earlier"))
    salt_window = Window.partitionBy(*keys).orderBy("row.doc_id", "row.piece", "serial")
    rank = F.col("earlier") + F.row_number().over(salt_window) - 1
    return salted_df.join(offsets_df, keys).withColumn("rank", rank)


def _build_slots(spark: SparkSession, layouts: list[Layout]) -> DataFrame:
    """Map each length's rank ranges to runs. The lookup table's size is bounded by the capacity."""
    rows, next_rank, first_sequence = [], Counter(), 0
    for _, runs, sequences in layouts:
        offset = 0
        for length, pieces in runs:
            rows.append(
                (length, next_rank[length], first_sequence, sequences, offset, pieces)
            )
            next_rank[length] += sequences * pieces
            offset += length * pieces
        first_sequence += sequences
    columns = (
        "length",
        "first_rank",
        "first_sequence",
        "sequences",
        "first_offset",
        "pieces",
    )
    return spark.createDataFrame(rows, ", ".join(f"{name} bigint" for name in columns))
