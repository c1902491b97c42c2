"""Text functions that Spark has no built-in for."""

from __future__ import annotations

import re
import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# The function travels by value, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Unicode's white space, by code point.
_SPACES = (*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
BLANKS = re.compile(f"[{''.join(map(chr, _SPACES))}]+")


def plain_name(name: str | None) -> str | None:
    """A name in lower case, without accents and stray blanks, so that its spellings agree; null if nothing is left."""
    parts = unicodedata.normalize("NFD", (name or "").lower())
    letters = "".join(c for c in parts if not unicodedata.category(c).startswith("M"))
    return BLANKS.sub(" ", letters).strip(" ") or None


@pandas_udf(StringType())
def plain_names(names: pd.Series) -> pd.Series:
    return names.map(plain_name, na_action=None)
