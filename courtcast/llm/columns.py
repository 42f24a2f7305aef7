"""Column helpers shared by the text operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def or_empty(col_name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def to_utf8_bytes(col_name: str) -> Column:
    """Encode a column as valid UTF-8. Nulls become empty, and invalid sequences become U+FFFD."""
    return F.make_valid_utf8(or_empty(col_name)).cast("binary")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_cols = {column.lower() for column in df.columns}
    while any(column.endswith(name) for column in existing_cols):
        name += "_"
    return name


def apply_with_temp_columns(
    df: DataFrame, temp_cols: Sequence[str], transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `transform` and drop its `temp_cols`, preserving input columns with the same names."""
    aliases = {
        name: unique_column_name(df, f"own_{name}")
        for name in df.columns
        if name.lower() in temp_cols
    }
    result_df = transform(df.withColumnsRenamed(aliases)).drop(*temp_cols)
    return result_df.withColumnsRenamed(
        {alias: name for name, alias in aliases.items()}
    )


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if it is used for each array element."""
    return F.transform(F.array(value), func)[0]


def in_fold(num_folds: int, fold: int) -> Column:
    """Test whether CRC-32 of `doc_id` as a string, mod `num_folds`, is `fold`. False for null."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)
