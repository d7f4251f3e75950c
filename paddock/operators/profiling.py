"""Column profiles of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: Distinct values are counted in sketches of 2**14 numbers, which are off by less than a hundredth as a rule.
SKETCH_BITS = 14


def profile(table: DataFrame, name: str) -> DataFrame:
    """One row per column of ``table``: rows, nulls, blank texts and about how many distinct values.

    A text is blank if it is empty or ``\\N`` without the spaces around it. One aggregate reads the
    table once; an empty table gives zeros.
    """
    def counts(field) -> F.Column:
        c = F.col(field.name)
        hashed = F.when(c.isNotNull(), F.xxhash64(c))  # sketches skip empty texts, but not their hash
        blank = F.count_if(F.trim(c).isin("", "\\N")) if isinstance(field.dataType, StringType) else F.lit(0)
        return F.struct(
            F.lit(name.lower()).alias("table_name"),
            F.lit(field.name).alias("column_name"),
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(c.isNull()).alias("null_count"),
            blank.cast("bigint").alias("blank_count"),
            F.hll_sketch_estimate(F.hll_sketch_agg(hashed, F.lit(SKETCH_BITS))).alias("distinct_approx"),
        )

    return table.agg(F.array(*map(counts, table.schema.fields)).alias("columns")).select(F.inline("columns"))
