"""Validate extract files (JSON arrays of flat records) and explode them to one row per record."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from priceloom.functions.documents import (
    parse_json_strict,
    mark_literals,
    restore_literals,
)
from priceloom.operators.relational import with_column_evaluated_once
from priceloom.schemas import TEXT, struct_of


def with_file_outcome(files: DataFrame) -> DataFrame:
    """Add each file's `record_count` and `outcome`: ok, empty or broken.

    A file is broken, with a null count, unless its entire content is a JSON array of objects.
    A truncated file is rejected in full, even if some of its records are complete.
    """

    def count_objects(records: Column) -> Column:
        return F.when(F.forall(records, F.isnotnull), F.size(records).cast("long"))

    record_count = parse_json_strict(
        F.col("file_text"), ArrayType(struct_of()), count_objects
    )
    outcome = (
        F.when(F.col("record_count") > 0, "ok")
        .when(F.col("record_count") == 0, "empty")
        .otherwise("broken")
    )
    return with_column_evaluated_once(files, "record_count", record_count).withColumn(
        "outcome", outcome
    )


def split_records(files: DataFrame) -> DataFrame:
    """Explode valid files to one row per record, with `record_no`, `item_id` and `raw_json`.

    `raw_json` preserves the source record, including unknown fields, nulls and exact digits.
    """
    elements = F.from_json(mark_literals(F.col("file_text")), ArrayType(TEXT))
    records = files.select("*", F.posexplode(elements).alias("place", "raw_json")).drop(
        "file_text"
    )
    item_id = F.from_json("raw_json", struct_of(item_id=TEXT))["item_id"]
    return records.withColumns(
        {
            "record_no": F.col("place").cast("long") + 1,
            "item_id": restore_literals(item_id),
            "raw_json": restore_literals(F.col("raw_json")),
        }
    ).drop("place")
