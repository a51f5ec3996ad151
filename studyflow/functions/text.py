"""Unicode forms of texts, which Spark's own functions can't compute.

The functions handed to Arrow are defined inside the others, so executors need
no copy of this package. Apply them to few rows: distinct or rejected ones.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode categories that loose_form removes: marks, white space, control and format characters.
UNSEEN = ("M", "Z", "Cc", "Cf")


def compatible_form(text: Column) -> Column:
    """``text`` after Unicode compatibility composition (NFKC); null stays null."""
    def compose(texts: pd.Series) -> pd.Series:
        return texts.map(lambda value: unicodedata.normalize("NFKC", value), na_action="ignore")

    return F.pandas_udf(compose, "string")(text)


def loose_form(text: Column) -> Column:
    """What is left of ``text`` without case, accents, white space and invisible characters; may be empty."""
    unseen = UNSEEN

    def strip(texts: pd.Series) -> pd.Series:
        return texts.map(lambda value: "".join(
            c for c in unicodedata.normalize("NFKD", value) if not unicodedata.category(c).startswith(unseen)).casefold(), na_action="ignore")

    return F.pandas_udf(strip, "string")(text)
