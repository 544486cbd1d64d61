"""One spelling for each department and crop."""

from __future__ import annotations

import re
from unicodedata import normalize

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: Runs of the characters with Unicode's White_Space property.
_BLANKS = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def canonical_name(name: str) -> str | None:
    """``name`` in upper case with composed accents and single blanks; None if empty."""
    return normalize("NFC", normalize("NFC", _BLANKS.sub(" ", name).strip(" ")).upper()) or None


@F.arrow_udf(StringType())
def _canonical(column: pa.Array) -> pa.Array:
    # Names repeat a lot: each different one of a batch is worked out once.
    coded = column.dictionary_encode()
    known = pa.array([canonical_name(name) for name in coded.dictionary.to_pylist()], pa.string())
    return known.take(coded.indices)


def unify_names(records: DataFrame, *columns: str) -> DataFrame:
    """``records`` with the names in ``columns`` replaced by their canonical form."""
    return records.withColumns({column: _canonical(column) for column in columns})


def canonical_names(records: DataFrame) -> DataFrame:
    """record_id, department and crop of every record, names in canonical form.

    Spark has no function that composes accents, hence the Arrow function.  NULL stays
    NULL, and a name of white space only becomes NULL."""
    return unify_names(records.select("record_id", "department", "crop"), "department", "crop")
