"""Title normalisation.

Wiki titles are matched exactly, so a link target spelled slightly differently
from the page it means (leading space, spaces for underscores, decomposed
accents, lower-case first letter) matches nothing. ``normalize_title`` maps
such spellings to the canonical form: white space trimmed at both ends,
remaining spaces turned into underscores, Unicode NFC, first character upper
case. Spark has no built-in Unicode normalisation, so this runs as a
vectorised pandas UDF; it is applied only to titles that failed the exact
match, a small share of all rows.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def canonical_title(title: str | None) -> str | None:
    """The canonical spelling of one title (``None`` stays ``None``)."""
    if title is None:
        return None
    t = unicodedata.normalize("NFC", title.strip().replace(" ", "_"))
    return t[:1].upper() + t[1:]


@F.pandas_udf(T.StringType())
def _normalize(titles: pd.Series) -> pd.Series:
    return titles.map(canonical_title, na_action="ignore")


def normalize_title(col: Column | str) -> Column:
    """Column expression giving the canonical spelling of a title column."""
    return _normalize(F.col(col) if isinstance(col, str) else col)
