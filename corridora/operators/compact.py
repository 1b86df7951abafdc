"""Pack many short string columns into one grouping key to reduce memory use and shuffle size.

In a hashed or shuffled row, every column takes eight bytes, even when null, and string data is
padded to a multiple of eight. For dozens of codes and labels, that is several times the data size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from corridora.functions.columns import column, make_unique_name

_SEPARATOR, _NULL = "\x1f", "\x1e"


def aggregate_with_packed_keys(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Compute ``aggregates`` as ``groupBy(*keys)`` would, packing the string keys internally.

    Values that would not round-trip through a delimited string fall back to an array.
    """
    string_keys = [key for key in keys if df.schema[key].dataType == StringType()]
    other_cols = [column(key) for key in keys if key not in string_keys]
    used_names = [*df.columns, *aggregates]
    packed_key = make_unique_name("joined", used_names)
    array_key = make_unique_name("apart", used_names)
    string_cols = list(map(column, string_keys))
    content = F.concat_ws(" ", *string_cols)
    can_pack = (
        ~content.contains(_SEPARATOR)
        & ~content.contains(_NULL)
        & F.is_valid_utf8(content)
    )
    packed = F.concat_ws(
        _SEPARATOR, *(F.coalesce(col, F.lit(_NULL)) for col in string_cols)
    )
    unpacked = F.transform(
        F.split(packed_key, _SEPARATOR), lambda x: F.when(x != _NULL, x)
    )
    agg_df = (
        df.withColumn(packed_key, F.when(can_pack, packed))
        .withColumn(
            array_key,
            F.when(
                F.col(packed_key).isNull(), F.array(*string_cols).cast("array<string>")
            ),
        )
        .groupBy(packed_key, array_key, *other_cols)
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .withColumn(array_key, F.coalesce(array_key, unpacked))
    )
    restored_cols = {
        key: F.get(array_key, index).alias(key, metadata=df.schema[key].metadata)
        for index, key in enumerate(string_keys)
    }
    return agg_df.select(
        *(restored_cols.get(name, column(name)) for name in (*keys, *aggregates))
    )
