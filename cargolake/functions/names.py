"""Normal form of free-text city names for fuzzy-but-safe matching."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code with the UDF, so Python workers need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def normal_form(name: str | None) -> str | None:
    """NFC form, surrounding white space removed, full Unicode case folding."""
    if name is None:
        return None
    return unicodedata.normalize("NFC", name).strip().casefold()


@F.pandas_udf(T.StringType())
def normal_form_udf(names: pd.Series) -> pd.Series:
    """Arrow-batched :func:`normal_form`.

    Spark has no built-in Unicode normalisation or full case folding, so this
    runs in Python; callers apply it to distinct names only.
    """
    return names.map(normal_form, na_action="ignore")
