"""User-defined functions: a row-at-a-time and a vectorised first-letter function.

Both return the first Unicode character of a string, NULL for NULL or
empty input. The pandas version moves whole Arrow batches to Python and is
the one to use on large tables; prefer a built-in expression
(``substring(s, 1, 1)``) when the semantics allow.
"""

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _first_letter(s):
    if s is None or s == "":
        return None
    return s[0]


first_letter_udf = F.udf(_first_letter, StringType())


@F.pandas_udf(StringType())
def first_letter_pandas(s: pd.Series) -> pd.Series:
    # astype("string") keeps an all-NULL batch typed for the Arrow conversion.
    return s.astype("string").str.slice(0, 1).replace("", pd.NA).astype("string")


def register_first_letter(spark: SparkSession, name: str = "first_letter", vectorized: bool = True):
    """Make the first-letter function callable from SQL under ``name``."""
    return spark.udf.register(name, first_letter_pandas if vectorized else first_letter_udf)
