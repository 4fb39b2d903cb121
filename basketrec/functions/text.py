"""Text helpers that Spark has no built-in for.

Spark SQL offers no Unicode normalization function, so NFC is a vectorized
pandas UDF: one Arrow batch per call, plain ``unicodedata`` per value.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def nfc(values: pd.Series) -> pd.Series:
    """Unicode NFC form of each string; NULL stays NULL."""
    return values.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else None)


def strict_decimal_id(text: Column) -> Column:
    """True when ``text`` is a well-formed user id: ASCII digits only, no sign, no leading zero."""
    return text.rlike(r"\A(?:0|[1-9][0-9]*)\z")
