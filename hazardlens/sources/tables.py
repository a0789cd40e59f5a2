"""Loading tables with their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from urllib.parse import unquote

import pyarrow as pa
from pyarrow import fs, parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from hazardlens.sources import schemas
from hazardlens.sources.batches import STREAMED, read_store
from hazardlens.sources.publish import read_feeds


COLLATION_SETTING = "hazardlens.collation"


class SchemaDriftError(ValueError):
    """A stored table's columns or types differ from its declared schema."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def check_schema(actual, declared, name: str) -> None:
    """Fail unless ``actual`` has exactly the declared column names and types."""
    want = [(f.name, f.dataType) for f in declared.fields]
    got = [(f.name, f.dataType) for f in actual.fields]
    if want != got:
        missing = [n for n, _ in want if n not in dict(got)]
        extra = [n for n, _ in got if n not in dict(want)]
        wrong = [n for n, t in want if n in dict(got) and dict(got)[n] != t]
        raise SchemaDriftError(
            f"table {name}: missing {missing}, unexpected {extra}, wrong type {wrong}")


def load_table(spark: SparkSession, root: str | Sequence[str], name: str, verify: bool = True,
               collation: str | None = None) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema.

    With ``verify`` the schema stored in the Parquet footers is compared first
    (a metadata read, no data is scanned) and any drift raises.  ``root`` may
    also list several folders: the one with the stored tables, then those to
    which ingestion appended rows.

    Text compares exactly unless a ``collation`` is named, here or for all
    reports of a session in its setting ``hazardlens.collation``.  Under
    ``UNICODE_CI_AI``, as in most live databases, texts that differ only in
    case or accents are equal, group together and match each other in filters
    and joins; filters on them then aren't pushed to the Parquet scan.
    """
    if not isinstance(root, str):
        parts = [load_table(spark, root[0], name, verify, collation)]
        parts += [part if collation is None else _collated(part, collation)
                  for folder in root[1:] for part in _added(spark, folder, name)]
        return reduce(DataFrame.unionByName, parts)
    declared = schemas.ALL[name]
    path = table_path(root, name)
    if verify:
        check_schema(spark.read.parquet(path).schema, declared, name)
    collation = collation or spark.conf.get(COLLATION_SETTING, None)
    table = spark.read.schema(declared).parquet(path)
    return _collated(table, collation) if collation else table


def _collated(table: DataFrame, collation: str) -> DataFrame:
    return table.withColumns({name: F.collate(name, collation) for name, kind in table.dtypes
                              if kind == "string"})


def _added(spark: SparkSession, folder: str, name: str) -> Iterator[DataFrame]:
    """What ingestion appended to table ``name`` under ``folder``: keyed rows, and rows without a key from feeds and streams."""
    for read in (lambda: load_table(spark, folder, name), lambda: read_feeds(spark, folder, name),
                 lambda: read_store(spark, folder, f"{STREAMED}{name}").select(schemas.ALL[name].names)):
        try:
            yield read()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise


def _with_layout(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the columns and types that each row's Parquet file holds, read from its footer."""
    for batch in batches:
        layouts = []
        for uri in batch.column("file").to_pylist():
            system, path = fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
            with system.open_input_file(path) as file:
                layouts.append(parquet.read_schema(file).remove_metadata().to_string())
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(layouts, pa.string())],
                                         [*batch.schema.names, "layout"])


def check_files(spark: SparkSession, root: str, names: Iterable[str]) -> None:
    """Fail if any single file of the tables has other columns or types than declared.

    Spark reads a column that a file lacks as NULL, and takes a folder's schema
    from one file.  Here tasks read every file's footer, and one file of each
    layout found is compared with the declared schema.
    """
    files = [(name, file) for name in names for file in load_table(spark, root, name).inputFiles()]
    layouts = (spark.createDataFrame(files, "name string, file string")
               .mapInArrow(_with_layout, "name string, file string, layout string")
               .groupBy("name", "layout").agg(F.min("file").alias("file")))
    for row in layouts.collect():
        check_schema(spark.read.parquet(unquote(row["file"])).schema, schemas.ALL[row["name"]], row["name"])


def load_enlarged(spark: SparkSession, root: str, additions: str, name: str) -> DataFrame:
    """Table ``name`` under ``root`` together with the rows appended to it under ``additions``."""
    return load_table(spark, [root, additions], name)


def load_table_as(spark: SparkSession, path: str, name: str, fmt: str = "parquet",
                  **options) -> DataFrame:
    """Read table ``name`` stored at ``path`` as parquet, csv or json with its declared schema.

    CSV keeps spaces and reads doubled quotes, as the exports write them.
    """
    declared = schemas.ALL[name]
    reader = spark.read.schema(declared)
    if fmt == "csv":
        reader = reader.options(header="true", quote='"', escape='"', multiLine="true",
                                ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
    return reader.options(**options).format(fmt).load(path)


def load_jdbc_table(spark: SparkSession, url: str, name: str, properties: dict,
                    partition_column: str = "id", lower_bound: int = 1, upper_bound: int = 1,
                    num_partitions: int = 1) -> DataFrame:
    """Read table ``name`` from a live database, split into ranges of ``partition_column``.

    Each of ``num_partitions`` tasks reads one id range, so a large table is
    read in parallel; the result is cast to the declared schema.
    """
    declared = schemas.ALL[name]
    df = spark.read.jdbc(url, name, column=partition_column, lowerBound=lower_bound,
                         upperBound=upper_bound, numPartitions=num_partitions,
                         properties=properties)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in declared.fields])


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    """One row per stored table: name, rows as stored and declared column count.

    Every file of each table is checked for drift; the eight counts run as one
    job over a union of global aggregates.
    """
    check_files(spark, root, schemas.STORED)
    parts = []
    for name, declared in schemas.STORED.items():
        df = load_table(spark, root, name, verify=False)
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(name).alias("table_name"), "row_count",
                             F.lit(len(declared.fields)).cast("int").alias("column_count")))
    return reduce(DataFrame.unionByName, parts)
