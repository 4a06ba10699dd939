"""Product description normalisation."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_description(text: Column) -> Column:
    """Trim spaces, lower-case, then keep only a-z, 0-9 and the space.

    There is no second trim and inner spaces are not collapsed, so
    ``Café & Tea`` becomes ``caf  tea``.
    """
    return F.regexp_replace(F.lower(F.trim(text)), "[^a-z0-9 ]", "")
