"""Text normalisation as built-in column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading and trailing white space, Unicode separators such as U+3000 included.
_EDGE_SPACE = r"^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$"
# A character that text to be trimmed starts or ends with; white space may stand before a final next-line mark.
_SPACE = r"[\s\p{Z}\x{FEFF}\x{85}]"


def trim_unicode(col: Column | str) -> Column:
    """Strip leading and trailing white space of any script; inner spacing and case are kept.

    Only the two outer characters of most texts are looked at, as searching whole texts takes much longer.
    """
    c = F.col(col) if isinstance(col, str) else col
    edges = F.concat(F.substring(c, 1, 1), F.substring(c, -1, 1))
    return F.when(edges.rlike(_SPACE), F.regexp_replace(c, _EDGE_SPACE, "")).otherwise(c)
