"""Reader for JSON Lines files with an explicit schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, isnotnull, isnull, when

from latentshelf.functions.columns import with_pushdown_barrier
from latentshelf.sources.lines import with_origin

_CORRUPT_RECORD_COLUMN = "_corrupt_record"


def read_json_lines(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Return each non-blank line's `file_name` and either its parsed `record` or, if corrupt, its `raw_line`.

    A line is corrupt if it is not a single JSON object, or if a field's value does not match its declared type.
    """
    lines = with_origin(spark.read.text(path)).filter(col("raw_line").rlike(r"\S"))
    record = from_json(
        "raw_line",
        f"{schema}, {_CORRUPT_RECORD_COLUMN} STRING",
        {"columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN},
    )
    parsed = lines.select(
        "file_name", "raw_line", with_pushdown_barrier(record.alias("record"))
    )
    is_valid = isnotnull("record") & isnull(col("record")[_CORRUPT_RECORD_COLUMN])
    return parsed.withColumns(
        {
            "record": when(is_valid, col("record").dropFields(_CORRUPT_RECORD_COLUMN)),
            "raw_line": when(~is_valid, col("raw_line")),
        }
    )
