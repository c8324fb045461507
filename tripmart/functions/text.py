"""Text clean-up: null tokens and dimension member names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.schemas import MAX_NAME_LENGTH, NULL_TOKENS


def null_tokens_to_null(c: Column, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """NULL when the whole value equals a token (case-sensitive, untrimmed)."""
    return F.when(c.isin(list(tokens)), F.lit(None).cast("string")).otherwise(c)


def member_name(c: Column) -> Column:
    """The dimension member a name belongs to: spaces trimmed, NULL as ''.

    Case and Unicode form are kept, so 'Lisbon' and 'lisbon' stay two members.
    """
    return F.coalesce(F.trim(c), F.lit(""))


def name_too_long(c: Column, limit: int = MAX_NAME_LENGTH) -> Column:
    """True when the trimmed name has more than ``limit`` characters; NULL passes."""
    return F.coalesce(F.length(F.trim(c)) > F.lit(limit), F.lit(False))
