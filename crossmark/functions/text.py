"""String expressions: access-token masking and ticker normalisation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters that end an access token in a URL or log line: ``&``, white
#: space and both quote characters.
_TOKEN_VALUE = r"""[^&\s"']+"""


def mask_tokens(col: Column | str) -> Column:
    """Replace every ``token=<value>`` value with ``***``; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, "token=" + _TOKEN_VALUE, "token=***")


def normalise_ticker(col: Column | str) -> Column:
    """Trim surrounding white space (including no-break spaces) and upper-case."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.regexp_replace(c, r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""))
