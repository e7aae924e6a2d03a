"""Read and write CSV files without trimming, changing case or converting values."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rodante.functions.text import null_if_token
from rodante.sources.files import Location


def read_csv(
    spark: SparkSession,
    path: str,
    separator: str = ",",
    multi_line: bool = True,
    infer_types: bool = False,
    **options: str,
) -> DataFrame:
    """Read a UTF-8 CSV file, or a directory of files with the same header.

    Columns are strings unless `infer_types` is set. With `multi_line`, quoted cells may contain
    line breaks and each file is read by a single task. Without it, large files are split.
    Additional `options` are passed to Spark's CSV reader.
    """
    reader = spark.read.options(
        header=True,
        sep=separator,
        escape='"',
        multiLine=multi_line,
        inferSchema=infer_types,
        enforceSchema=False,
    )
    return reader.options(**options).csv(path)


def replace_null_tokens(rows: DataFrame) -> DataFrame:
    """Replace null tokens with null in all string columns."""
    string_columns = [name for name, dtype in rows.dtypes if dtype == "string"]
    return rows.withColumns(
        {name: null_if_token(col(f"`{name}`")) for name in string_columns}
    )


def write_csv(
    rows: DataFrame,
    path: str,
    folders_by: Sequence[str] = (),
    separator: str = ",",
    **options: str,
) -> None:
    """Create or overwrite a directory of CSV files with headers, partitioned by `folders_by`.

    Leading and trailing whitespace is preserved. Nulls are written as empty cells, and empty strings as `""`.
    """
    Location(rows.sparkSession, path).require_replaceable()
    writer = rows.write.mode("overwrite").options(
        header=True,
        sep=separator,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        partitionOverwriteMode="static",
    )
    writer.options(**options).partitionBy(*folders_by).csv(path)


def read_written_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the output of `write_csv` back losslessly, excluding partition columns."""
    # The default nullValue would also convert quoted empty strings to null.
    null_sentinel = uuid.uuid4().hex
    reader = spark.read.schema(schema).options(
        header=True,
        escape='"',
        multiLine=True,
        nullValue=null_sentinel,
        recursiveFileLookup=True,
    )
    return reader.csv(path)
