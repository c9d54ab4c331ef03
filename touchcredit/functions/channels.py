"""Channel names as the journey model sees them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Markov states that frame every journey; a channel with one of these
# names would collide with them, so such names resolve to NULL.
START = "Start"
CONVERSION = "Conversion"
NULL_STATE = "Null"
RESERVED_STATES = (START, CONVERSION, NULL_STATE)

# White space removed around channel names: space, tab, carriage return, line feed.
SPACE_CHARS = " \t\r\n"


def strip_space(col: Column | str) -> Column:
    """Remove spaces, tabs, CR and LF from both ends (nothing else)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(SPACE_CHARS))


def resolve_channel(col: Column | str) -> Column:
    """The channel a raw spelling resolves to.

    Surrounding white space is removed; an empty result or a reserved state
    name becomes NULL.  Case and Unicode form are kept, so variants stay
    distinct channels.
    """
    trimmed = strip_space(col)
    return F.when((trimmed == "") | trimmed.isin(*RESERVED_STATES), F.lit(None).cast("string")) \
        .otherwise(trimmed)
