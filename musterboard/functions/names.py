"""Member name resolution."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def resolved_name(display, real) -> Column:
    """Display name unless NULL or '', else real name unless NULL or '', else NULL.

    Spaces, case and Unicode are kept: a name of spaces is still a name.
    """
    d = F.col(display) if isinstance(display, str) else display
    r = F.col(real) if isinstance(real, str) else real
    return F.coalesce(F.nullif(d, F.lit("")), F.nullif(r, F.lit("")))
