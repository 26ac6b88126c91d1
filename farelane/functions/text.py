"""Text normalization."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    java_method,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    trim,
    when,
)

from farelane.functions import ColumnOrName, as_column


def normalize_unicode(text: ColumnOrName) -> Column:
    """Normalize to Unicode NFC. Spark has no built-in for this, but its bundled ICU library avoids a Python UDF."""
    text = as_column(text)
    normalized = java_method(
        lit("com.ibm.icu.text.Normalizer"), lit("compose"), text, lit(False)
    )
    return when(octet_length(text) > length(text), normalized).otherwise(text)


def normalize_name(name: ColumnOrName) -> Column:
    """Normalize a name to lowercase NFC, then collapse and trim whitespace. Accents are preserved."""
    return trim(regexp_replace(lower(normalize_unicode(name)), r"[ \t\r\n]+", " "))
