"""String cleaning applied wherever rows cross a zone boundary.

Text hand-offs between the daily jobs trim strings and turn blank fields into
null, so every zone and every lookup compares cleaned values.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def clean(col: Column | str) -> Column:
    """Trim edge spaces; a blank string becomes null."""
    c = F.col(col) if isinstance(col, str) else col
    trimmed = F.trim(c)
    return F.when(trimmed == "", F.lit(None).cast("string")).otherwise(trimmed)


def clean_columns(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Clean the given string columns (all string columns by default), keeping order."""
    if columns is None:
        wanted = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    else:
        wanted = set(columns)
    return df.select(*[clean(c).alias(c) if c in wanted else F.col(c) for c in df.columns])
