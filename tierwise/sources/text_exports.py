"""ERP exports that arrive as CSV or JSON files instead of Parquet.

Both are read with the export's declared schema. A record that does not fit it, such as
an amount that is no number, is set aside with its text; it neither stops the load nor
touches its neighbours.

CSV files have a header line, quotes doubled inside quoted values, nothing for NULL and
``""`` for an empty text. JSON files hold one object per line. Times are written as
2026-12-01T10:00:00.123456.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tierwise.sources.storage import store_columns

TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
#: How a quoted empty value is told from a missing one: a character that no export holds.
EMPTY = "\u0001"
RAW = "raw_record"
OPTIONS = {
    "csv": {
        "header": True,
        "multiLine": True,
        "lineSep": "\n",
        "quote": '"',
        "escape": '"',
        "emptyValue": EMPTY,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "maxCharsPerColumn": -1,
        "timestampNTZFormat": TIME_FORMAT,
    },
    "json": {"timestampNTZFormat": TIME_FORMAT},
}


def load_text_export(spark: SparkSession, path: str, declared: StructType, file_format: str) -> DataFrame:
    """The records of a text export: ``rejected``, the declared columns, ``raw_record``.

    A record that fits the schema has its typed values and no raw text. A malformed one is
    ``rejected``, with NULL in every declared column and its text as it was written.

    The text is parsed once, whole, and the result kept: parsing only the columns that a
    query asks for would miss what is wrong in the others.
    """
    with_raw = StructType([*declared.fields, StructField(RAW, StringType())])
    reader = spark.read.schema(with_raw).option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", RAW)
    records = reader.options(**OPTIONS[file_format]).format(file_format).load(path)
    rejected = F.col(RAW).isNotNull()

    def accepted(field: StructField) -> F.Column:
        value = F.col(field.name)
        if file_format == "csv" and isinstance(field.dataType, StringType):
            value = F.when(value == EMPTY, F.lit("")).otherwise(value)
        return F.when(~rejected, value).alias(field.name)

    return store_columns(records.select(rejected.alias("rejected"), *map(accepted, declared.fields), RAW))
