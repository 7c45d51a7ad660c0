"""User-level flags derived from the user id."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lanelens.functions.columns import as_column

# Ids of this prefix are the registration-bearing id family of the tracking system.
ACCOUNT_PREFIX = "JNAA"


def registration_flag(user_id, registered_when_prefix: bool = True, prefix: str = ACCOUNT_PREFIX) -> Column:
    """'yes' / 'no' registration label from a case-sensitive id prefix test.

    The two summary tables read the prefix in opposite directions, so the
    direction is a parameter: with ``registered_when_prefix`` ids starting with
    the prefix are 'yes', otherwise they are 'no'.  A null id fails both tests
    and is labelled 'yes' either way.
    """
    starts = as_column(user_id).startswith(prefix)
    if registered_when_prefix:
        return F.when(~starts, F.lit("no")).otherwise(F.lit("yes"))
    return F.when(starts, F.lit("no")).otherwise(F.lit("yes"))
