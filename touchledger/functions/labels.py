"""Normalisation of free-text channel labels."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def normal_form(label: Column | str) -> Column:
    """Normalise a label to lowercase Unicode NFKC, then collapse and trim whitespace.

    Spark has no built-in Unicode normalisation, so that step runs in a pandas UDF. Apply this to distinct labels
    rather than to every session.
    """

    @F.pandas_udf("string")
    def normalise_labels(labels: pd.Series) -> pd.Series:
        return labels.map(
            lambda text: unicodedata.normalize("NFKC", text).lower(), na_action="ignore"
        )

    return F.trim(F.regexp_replace(normalise_labels(label), r"\p{IsWhite_Space}+", " "))
