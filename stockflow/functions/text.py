"""Text column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_vendor_name(name: Column) -> Column:
    """Vendor name without surrounding white space, upper-cased; NULL stays NULL."""
    return F.upper(F.regexp_replace(name, r"^\s+|\s+$", ""))
