"""ASCII folding for Unicode text."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, pandas_udf, when
from pyspark.sql.types import StringType

from wordtide.functions.text import is_ascii


def ascii_fold(text: Column) -> Column:
    """Normalize text to NFKD and drop every character above U+007F.

    Spark has no built-in Unicode normalization, so this uses a pandas UDF. Only non-ASCII values are sent to
    Python, and callers apply it to distinct words rather than to every occurrence.
    """
    fold_udf = pandas_udf(_fold_to_ascii, StringType())
    return coalesce(fold_udf(when(~is_ascii(text), text)), text)


def _fold_to_ascii(texts: pd.Series) -> pd.Series:
    return texts.map(
        lambda text: "".join(filter(str.isascii, unicodedata.normalize("NFKD", text))),
        na_action="ignore",
    )
