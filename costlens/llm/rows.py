"""Input rows carried whole beside results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def doc_struct(docs: DataFrame, returning: Sequence[str] | None = None) -> Column:
    """The input row as one struct column ``doc``.

    ``returning`` limits it to some columns, which spares a step that stores
    or shuffles its rows the texts when only identifiers are wanted back.
    """
    return F.struct(*(returning if returning is not None else ["*"])).alias("doc")
