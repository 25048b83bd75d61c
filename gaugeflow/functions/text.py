"""String helpers for extracting identifiers and normalizing names."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, substring_index, trim, upper


def uri_id(uri: Column | str) -> Column:
    """Extract the last segment of a URI (the whole string if it has no slash), or null if empty."""
    return nullif(substring_index(uri, "/", -1), lit(""))


def normal_name(name: Column | str) -> Column:
    """Uppercase and trim a name so that it matches across feeds."""
    return trim(upper(name))
