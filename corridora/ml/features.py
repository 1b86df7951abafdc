"""Label and feature columns for the outflow model, and label encoding for education groups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corridora.functions.columns import map_lookup
from corridora.operators.joins import join_lookup, broadcast_if_small
from corridora.operators.ordering import number_rows
from corridora.operators.reshape import drop_null_rows
from corridora.storage.quarantine import build_rejection

LABEL = "total_migrants"
GROUP = "education_group"
CODE = "education_code"
RATIOS = ("male_ratio", "female_ratio")
FEATURES = (GROUP, *RATIOS)
HISTORY_COLUMNS = ("year", GROUP, LABEL, *RATIOS)

NO_CODE = -1


def build_training_set(df: DataFrame, id_cols: Sequence[str] = ()) -> DataFrame:
    """Select ``id_cols``, features and label from labelled rows. Null features are kept."""
    return drop_null_rows(df, [LABEL]).select(*id_cols, *FEATURES, LABEL)


def build_alphabetical_codes(
    df: DataFrame, label_col: str = GROUP, code_col: str = CODE
) -> DataFrame:
    """Assign zero-based codes to the distinct non-null labels in code point order.

    The vocabulary stays in a DataFrame, so it scales to any cardinality.
    """
    labels_df = drop_null_rows(df.select(label_col), [label_col]).distinct()
    code_expr = (F.col("position") - 1).cast("int").alias(code_col)
    return broadcast_if_small(
        number_rows(labels_df, [label_col]).select(label_col, code_expr)
    )


def apply_codes(df: DataFrame, codes: DataFrame) -> DataFrame:
    """Join codes from a ``(label, code)`` lookup table; null and unknown labels get -1."""
    label_col, code_col = codes.columns
    return join_lookup(df, codes, [label_col], "left").fillna({code_col: NO_CODE})


def encode_alphabetical(
    df: DataFrame, label_col: str = GROUP, code_col: str = CODE
) -> DataFrame:
    """Encode each label as its index among ``df``'s labels in code point order; null gets -1."""
    return apply_codes(df, build_alphabetical_codes(df, label_col, code_col))


def encode_with_map(
    df: DataFrame,
    mapping: Mapping[str, int],
    label_col: str = GROUP,
    code_col: str = CODE,
) -> DataFrame:
    """Encode labels using ``mapping``. Unmapped rows are marked as rejected, never defaulted."""
    reason = F.when(F.col(code_col).isNull(), "unknown_label")
    return df.withColumn(code_col, map_lookup(label_col, mapping)).select(
        "*", build_rejection(reason)
    )
