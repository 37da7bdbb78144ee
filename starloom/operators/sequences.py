"""Gap detection in integer sequences, without sorting the individual values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_or,
    bitwise_not,
    call_function,
    col,
    getbit,
    inline,
    lit,
    pmod,
    shiftleft,
    shiftrightunsigned,
)

from starloom.operators.ordering import running_totals

_WORD_BITS = 64


def _set_bit_positions(bitmap: Column) -> Column:
    """Return the positions of the set bits in ascending order."""
    return F.filter(
        lit(list(range(_WORD_BITS))), lambda position: getbit(bitmap, position) == 1
    )


def find_sequence_gaps(
    df: DataFrame, by: Sequence[str], sequence_col: str
) -> DataFrame:
    """Return the gaps between each group's values as inclusive ``first_missing`` to ``last_missing`` ranges.

    Nulls and duplicates are ignored. Adjacent values are packed into 64-bit bitmaps before the shuffle.
    Only runs of set bits are sorted, which is about one row per 64 values for a nearly complete sequence.
    """
    bit_position = pmod(sequence_col, lit(_WORD_BITS)).cast("int")
    bitmaps_df = (
        df.groupBy(*by, (col(sequence_col) - bit_position).alias("_base"))
        .agg(
            bit_or(
                call_function("shiftleft", lit(1).cast("bigint"), bit_position)
            ).alias("_word")
        )
        .filter("_word IS NOT NULL")
    )
    bitmap = col("_word")
    run_starts, run_ends = (
        bitmap.bitwiseAND(bitwise_not(shift(bitmap, 1)))
        for shift in (shiftleft, shiftrightunsigned)
    )
    run_bounds = inline(
        arrays_zip(_set_bit_positions(run_starts), _set_bit_positions(run_ends))
    ).alias("_opens", "_closes")
    runs_df = bitmaps_df.select(*by, "_base", run_bounds).selectExpr(
        *by, "_base + _opens AS _first", "_base + _closes AS _last"
    )
    return (
        running_totals(runs_df, by, ["_first"], {}, previous={"_before": "_last"})
        .filter("_before + 1 < _first")
        .selectExpr(*by, "_before + 1 AS first_missing", "_first - 1 AS last_missing")
    )
