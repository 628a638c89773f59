"""Read the corpus tables, each stored as a Parquet file or directory named `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from foyer.sources.inputs import input_path

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table's columns declared in SCHEMAS, cast to their declared types. Missing columns are skipped."""
    df = spark.read.parquet(input_path(data_dir, table))
    schema_fields = (column.split() for column in SCHEMAS[table].split(", "))
    return df.select(
        *(
            df[name].cast(sql_type)
            for name, sql_type in schema_fields
            if name in df.columns
        )
    )
