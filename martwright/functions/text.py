"""Normalization and tokenization for names and free text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    upper,
)

from martwright.functions.parsing import trim_whitespace


def normalize_text(text: str) -> Column:
    """Trim and lowercase a non-null text column, and strip its accents.

    Spark has no function for Unicode canonical decomposition, but it bundles ICU, which keeps this in the JVM.
    """
    decomposed = expr(
        f"reflect('com.ibm.icu.text.Normalizer', 'decompose', {trim_whitespace(text)}, false)"
    )
    return lower(regexp_replace(decomposed, r"\p{Mn}", ""))


def words(text: str) -> Column:
    """Tokenize a text column into lowercase words and symbols. Scripts without spaces are split per character."""
    token_pattern = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}]|[\p{L}\p{M}\p{N}]++|[\p{So}!?]"
    return regexp_extract_all(lower(upper(text)), lit(token_pattern), 0)
