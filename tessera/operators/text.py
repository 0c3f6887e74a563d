"""Text helpers: Unicode normalisation and word extraction.

Spark has no built-in Unicode normalisation, so ``nfc`` is a small vectorised
(Arrow-batched) pandas UDF around the standard library; everything else is a
JVM-side regular expression.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Ship this module's functions to Python workers by value, so executors need
# only pandas, not an installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# White space as Unicode defines it, for use inside the brackets of a regular expression.
WHITE_SPACE = r"\t\n\x0B\f\r \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
# A word: a maximal run of Unicode letters, combining marks and decimal digits.
WORD_PATTERN = r"[\p{L}\p{M}\p{Nd}]+"


def _nfc_series(s: pd.Series) -> pd.Series:
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


_nfc_udf = F.pandas_udf(_nfc_series, StringType())


def nfc(c: Column) -> Column:
    """Unicode NFC form of a string column (NULL stays NULL)."""
    return _nfc_udf(c)


def trimmed(c: Column) -> Column:
    """Text without white space of any kind at its ends."""
    return F.regexp_replace(c, rf"^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+\z", "")


def words(c: Column) -> Column:
    """Array of lower-cased words of NFC-normalised text (NULL text gives no words)."""
    return F.regexp_extract_all(F.lower(nfc(c)), F.lit(WORD_PATTERN), 0)
