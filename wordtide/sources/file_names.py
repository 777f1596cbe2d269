"""File name escaping for uncompressed files that Spark would otherwise try to decompress.

Files stored in a table are compressed only if they end in ``.gz``, but Spark infers a codec from many extensions.
Ambiguous names get a suffix on write, which readers strip before sorting by or reporting the path.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import left, length, when

from wordtide.storage.filesystem import escape_glob

PLAIN_SUFFIX = "~plain"

# Matches the other Spark and Hadoop codec extensions, plus the suffix itself so that escaping is reversible.
_AMBIGUOUS_SUFFIX_PATTERN = re.compile(
    rf"\.(?!gz$)(?i:bz2|deflate|gz|gzip|lz4|lzo|snappy|zstd?)$|{PLAIN_SUFFIX}$"
)


def escape_file_name(path: str) -> str:
    return path + PLAIN_SUFFIX if _AMBIGUOUS_SUFFIX_PATTERN.search(path) else path


def unescape_file_name(path: Column) -> Column:
    return when(
        path.endswith(PLAIN_SUFFIX), left(path, length(path) - len(PLAIN_SUFFIX))
    ).otherwise(path)


def build_file_name_glob(path: str) -> str:
    """Return a glob pattern that matches a file by either its original or its escaped name."""
    return _AMBIGUOUS_SUFFIX_PATTERN.sub(
        rf"{{\g<0>,\g<0>{PLAIN_SUFFIX}}}", escape_glob(path)
    )
