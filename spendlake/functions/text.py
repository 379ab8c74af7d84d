"""Text normalisation used to group questions and match service names."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def squeeze_spaces(text: Column) -> Column:
    """Strip surrounding white space and turn inner runs of white space into one space.

    Letter case and Unicode form are kept.
    """
    return F.regexp_replace(F.regexp_replace(text, r"\s+", " "), r"^ | $", "")


def fold_name(name: Column) -> Column:
    """A name's folded form: surrounding white space removed, lower-cased."""
    return F.lower(F.regexp_replace(name, r"^\s+|\s+$", ""))
