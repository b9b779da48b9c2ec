"""File writers and readers for record formats Spark has no DataFrame shorthand for.

Avro goes through the built-in Avro data source (its full class name, since
the short name is not registered everywhere). SequenceFiles have only an RDD
API, so rows are handed to it as ``(key, value)`` pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"
DEFLATE_CODEC = "org.apache.hadoop.io.compress.DefaultCodec"


def write_avro(df: DataFrame, path: str, schema_json: str) -> None:
    """Write ``df`` as Avro records that conform to the given record schema."""
    df.write.mode("overwrite").format(AVRO_FORMAT).option("avroSchema", schema_json).save(path)


def read_avro(spark: SparkSession, path: str, schema_json: str | None = None) -> DataFrame:
    reader = spark.read.format(AVRO_FORMAT)
    if schema_json:
        reader = reader.option("avroSchema", schema_json)
    return reader.load(path)


def write_sequence_file(df: DataFrame, key: str, value: str, path: str, codec: str = DEFLATE_CODEC) -> None:
    """Write two text columns as block-compressed key/value SequenceFiles, one file per partition.

    The key and value classes are given explicitly, so an empty input writes
    empty files instead of failing on type inference.
    """
    pairs = df.select(key, value).rdd.map(lambda r: (r[0], r[1]))
    pairs.saveAsNewAPIHadoopFile(
        path,
        outputFormatClass="org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat",
        keyClass="org.apache.hadoop.io.Text",
        valueClass="org.apache.hadoop.io.Text",
        conf={"mapreduce.output.fileoutputformat.compress": "true",
              "mapreduce.output.fileoutputformat.compress.codec": codec,
              "mapreduce.output.fileoutputformat.compress.type": "BLOCK"})


def read_sequence_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of text key/value SequenceFiles as ``(key, value)`` rows."""
    return spark.sparkContext.sequenceFile(path).toDF("key string, value string")


def write_delimited(df: DataFrame, folder: str, sep: str = ",", max_records: int | None = None) -> None:
    """Parallel delimited text (quoted CSV), optionally a new file every ``max_records`` rows."""
    writer = (df.write.mode("append").option("sep", sep).option("quoteAll", "true")
              .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false"))
    if max_records:
        writer = writer.option("maxRecordsPerFile", max_records)
    writer.csv(folder)


def write_text_lines(df: DataFrame, folder: str, max_records: int | None = None) -> None:
    """One line per row of a single text column; a new file every ``max_records`` rows."""
    writer = df.write.mode("append")
    if max_records:
        writer = writer.option("maxRecordsPerFile", max_records)
    writer.text(folder)
