"""Schemas and reader for the corpus tables, each stored as ``<name>.parquet`` in one directory."""

from pyspark.sql import DataFrame, SparkSession

from rentmill.sources.inputs import resolve_input_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with the columns listed in ``SCHEMAS``, preserving any extra columns.

    String columns are cast explicitly because writers often give all-null columns another type.
    """
    df = spark.read.parquet(resolve_input_path(data_dir, name))
    string_cols = [
        field.split()[0]
        for field in SCHEMAS[name].split(",")
        if field.endswith(" string")
    ]
    return df.withColumns(
        {col: df[col].cast("string") for col in string_cols if col in df.columns}
    )
