"""Read CSV files too large for one task in parallel blocks, with support for multiline cells.

Whether a line starts inside a quoted cell depends on all preceding lines. However, a line can only
preserve, toggle or reset that quote state, and the same holds for a whole block of lines. Each
block's state transition is therefore computed in parallel, and a small per-file prefix scan over
those transitions gives the initial state of every block.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corridora.functions.columns import with_costly
from corridora.operators.joins import join_lookup, broadcast_if_small
from corridora.session import checkpoint
from corridora.sources.files import RECORDS_PER_BUNDLE

SPLIT_THRESHOLD_BYTES = 64 << 20

TextPredicate = Callable[[Column], Column]

_BLOCK_KEY = ["path", "block"]


def bundle_records(
    lines_df: DataFrame,
    has_open_quote: TextPredicate,
    is_header_candidate: TextPredicate,
    is_record: TextPredicate,
    require_closed_quotes: bool,
) -> DataFrame:
    """Group lines into batches of complete ``records``, with ``earlier_records`` as the offset.

    Every batch includes its file's ``path`` and ``header_line``, and every file has one extra row
    without records. An invalid file produces only that row, with ``problem`` set. A file is invalid
    if it is not UTF-8, has no header, or ends inside a quoted cell when ``require_closed_quotes``
    is set.
    """
    records_df = checkpoint(
        _assemble_records(lines_df, has_open_quote, require_closed_quotes)
    )
    header_position = F.when(is_header_candidate(F.col("record")), F.col("position"))
    no_header_error = F.when(F.min(header_position).isNull(), "no_header")
    files_df = checkpoint(
        records_df.groupBy("path").agg(
            F.min(header_position).alias("header_at"),
            F.min_by("record", header_position).alias("header_line"),
            F.coalesce(F.max("problem"), no_header_error).alias("problem"),
        )
    )
    batch_id = F.floor(F.col("position.line") / RECORDS_PER_BUNDLE).alias("bundle")
    sorted_records = F.sort_array(F.collect_list(F.struct("position", "record")))[
        "record"
    ]
    body_df = join_lookup(
        records_df.drop("problem"), broadcast_if_small(files_df), ["path"]
    ).where((F.col("position") > F.col("header_at")) & is_record(F.col("record")))
    records_by_batch = body_df.groupBy(
        "path", "header_line", "position.block", batch_id
    )
    batches_df = records_by_batch.agg(sorted_records.alias("records"))
    block_counts_df = body_df.groupBy("path", "position.block").count()
    block_offset = _exclusive_running_sum(F.col("count"), ["path"], "block").alias(
        "before_block"
    )
    batch_offset = F.col("before_block") + _exclusive_running_sum(
        F.size("records"), _BLOCK_KEY, "bundle"
    )
    joined_df = batches_df.join(
        block_counts_df.select(*_BLOCK_KEY, block_offset), _BLOCK_KEY
    )
    with_offsets_df = joined_df.withColumn("earlier_records", batch_offset)
    combined_df = with_offsets_df.unionByName(files_df, allowMissingColumns=True)
    return combined_df.select(
        "path", "header_line", "records", "earlier_records", "problem"
    )


def _exclusive_running_sum(
    value: Column, partition_cols: Sequence[str], order_col: str
) -> Column:
    return (
        F.sum(value).over(Window.partitionBy(*partition_cols).orderBy(order_col))
        - value
    )


def _assemble_records(
    lines_df: DataFrame, has_open_quote: TextPredicate, require_closed_quotes: bool
) -> DataFrame:
    """Merge lines into ``path``, ``position`` and ``record``, or report the file's ``problem``."""
    text = F.regexp_replace("text", r"\r?\n\z", "")
    has_quote = F.col("text").contains('"')
    opens_quote = has_quote & has_open_quote(text)
    keeps_quote_open = ~has_quote | has_open_quote(F.concat(F.lit('"'), text))
    transitions_df = with_costly(
        lines_df, if_outside=opens_quote, if_inside=keeps_quote_open
    )
    line_states_df = checkpoint(
        _accumulate_quote_state(transitions_df, _BLOCK_KEY, "line")
    )
    block_states_df = checkpoint(
        _resolve_block_quote_state(line_states_df, require_closed_quotes)
    )

    block_window = Window.partitionBy(*_BLOCK_KEY).orderBy("line")
    ends_in_quotes = F.when(F.col("entered_inside"), F.col("if_inside")).otherwise(
        F.col("if_outside")
    )
    fragments_df = line_states_df.join(
        block_states_df.where("problem IS NULL"), _BLOCK_KEY
    ).select(
        *_BLOCK_KEY,
        F.struct("block", "line").alias("position"),
        "text",
        F.coalesce(F.lag(ends_in_quotes).over(block_window), "entered_inside").alias(
            "starts_inside"
        ),
        ends_in_quotes.alias("ends_inside"),
    )
    record = F.when(F.col("ends_inside"), F.col("text")).otherwise(text).alias("record")
    records_df = _merge_record_fragments(
        _merge_record_fragments(fragments_df, _BLOCK_KEY), ["path"]
    ).select("path", "position", record)
    rejected_df = (
        block_states_df.where("problem IS NOT NULL")
        .select("path", "problem")
        .distinct()
    )
    return records_df.unionByName(rejected_df, allowMissingColumns=True)


def _accumulate_quote_state(
    transitions_df: DataFrame, partition_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Convert ``if_outside`` and ``if_inside`` from per-row to cumulative state transitions.

    Each column indicates whether the text ends inside quotes, given that initial state.
    """
    running_window = Window.partitionBy(*partition_cols).orderBy(order_col)
    if_outside = F.col("if_outside")
    if_inside = F.col("if_inside")
    toggle_count = F.col("flips")
    last_reset = F.last(
        F.when(if_outside == if_inside, if_outside.cast("int") - toggle_count), True
    ).over(running_window)

    def ends_in_quotes(initial_state: int) -> Column:
        return (
            F.pmod(F.coalesce(last_reset, F.lit(initial_state)) + toggle_count, 2) == 1
        )

    toggle_counts_df = transitions_df.withColumn(
        "flips", F.count_if(if_outside & ~if_inside).over(running_window)
    )
    cumulative_df = toggle_counts_df.withColumns(
        {"if_outside": ends_in_quotes(0), "if_inside": ends_in_quotes(1)}
    )
    return cumulative_df.drop("flips")


def _resolve_block_quote_state(
    lines_df: DataFrame, require_closed_quotes: bool
) -> DataFrame:
    """Return each block's initial quote state (``entered_inside``) and its file's ``problem``."""
    blocks_df = lines_df.groupBy(*_BLOCK_KEY).agg(
        *(F.max_by(name, "line").alias(name) for name in ("if_outside", "if_inside")),
        F.bool_or(F.col("text").isNull()).alias("unreadable"),
    )
    file_window = Window.partitionBy("path")
    problem = F.when(F.bool_or("unreadable").over(file_window), "unreadable").when(
        F.max_by("if_outside", "block").over(file_window) & require_closed_quotes,
        "unclosed_quote",
    )
    return _accumulate_quote_state(blocks_df, ["path"], "block").select(
        *_BLOCK_KEY,
        F.lag("if_outside", default=False)
        .over(file_window.orderBy("block"))
        .alias("entered_inside"),
        problem.alias("problem"),
    )


def _merge_record_fragments(
    fragments_df: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    """Merge adjacent record fragments per ``partition_cols`` without shuffling complete records."""
    is_fragment = F.col("starts_inside") | F.col("ends_inside")
    record_id = F.count_if(~F.col("starts_inside")).over(
        Window.partitionBy(*partition_cols).orderBy("position")
    )
    sorted_fragments = F.sort_array(F.collect_list(F.struct("position", "text")))
    merged_df = (
        fragments_df.where(is_fragment)
        .withColumn("begun", record_id)
        .groupBy(*partition_cols, "begun")
        .agg(
            F.min("position").alias("position"),
            F.array_join(sorted_fragments["text"], "").alias("text"),
            F.min_by("starts_inside", "position").alias("starts_inside"),
            F.max_by("ends_inside", "position").alias("ends_inside"),
        )
    )
    return fragments_df.where(~is_fragment).unionByName(
        merged_df.drop("begun"), allowMissingColumns=True
    )
