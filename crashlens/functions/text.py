"""Name normalisation for string matching."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    octet_length,
    pandas_udf,
    regexp_replace,
    trim,
    upper,
    when,
)


def _strip_accents(name: str) -> str:
    decomposed = unicodedata.normalize("NFD", name.upper())
    return "".join(c for c in decomposed if not unicodedata.category(c).startswith("M"))


def _strip_accents_batch(names: pd.Series) -> pd.Series:
    return names.map(_strip_accents, na_action="ignore")


def normalise_name(name: str) -> Column:
    """Convert a name to upper case, strip accents, and trim and collapse spaces.

    Spark has no built-in Unicode decomposition, so non-ASCII names are handled by a pandas UDF.
    """
    # Mark as nondeterministic so that filter pushdown does not evaluate the UDF twice.
    strip_accents_udf = pandas_udf(_strip_accents_batch, "string").asNondeterministic()
    non_ascii_name = when(octet_length(name) > length(name), col(name))
    return trim(
        regexp_replace(
            coalesce(strip_accents_udf(non_ascii_name), upper(name)), " +", " "
        )
    )
