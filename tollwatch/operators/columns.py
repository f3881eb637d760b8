"""Column helpers that avoid re-evaluating expensive expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like ``withColumn``, but evaluate ``value`` only once per row.

    The optimizer inlines a regular column's expression into every filter that references it,
    which would parse a message several times. Generator output is not inlined.
    """
    return df.withColumn(name, explode(array(value)))
