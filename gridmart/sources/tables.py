"""Where a stored table's current files are and which columns it has, noted in the table's own folder.

The note makes three things cheap and safe. Reads take the columns from it, so no file footer is opened to
find them. A full refresh writes beside the files in use and then points the note to the new ones, in one
rename: readers see the old table or the new one, never a part. And an empty table still has its columns.
"""

from __future__ import annotations

import json
import os
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

NOTE = "_table.json"


class SchemaChange(ValueError):
    """A column of a stored table would change its type."""


class Table(NamedTuple):
    """A stored table: the folder of its current files, its columns, and folders of earlier versions."""

    folder: str
    schema: T.StructType
    earlier: tuple[str, ...] = ()


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def find(spark: SparkSession, path: str) -> Table | None:
    """The table stored under ``path``; None if nothing was noted there."""
    note, files = _file_system(spark, os.path.join(path, NOTE))
    if not files.exists(note):
        return None
    stream = files.open(note)
    try:
        found = json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()
    folder = os.path.join(os.path.dirname(path.rstrip("/")), found["folder"])
    return Table(folder, T.StructType.fromJson(found["schema"]), tuple(found["earlier"]))


def note(spark: SparkSession, path: str, table: Table) -> None:
    """Make ``table`` the one that readers of ``path`` see."""
    content = {"folder": os.path.basename(table.folder.rstrip("/")), "schema": table.schema.jsonValue(),
               "earlier": table.earlier}
    draft, files = _file_system(spark, os.path.join(path, f"{NOTE}.{uuid.uuid4().hex}"))
    stream = files.create(draft)
    stream.write(bytearray(json.dumps(content), "utf-8"))
    stream.close()
    jvm = spark.sparkContext._jvm
    overwrite = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    overwrite[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        files.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(draft, _file_system(spark, os.path.join(path, NOTE))[0], overwrite)


def new_version(path: str) -> str:
    """A folder beside ``path`` for the files of a full refresh."""
    return f"{path.rstrip('/')}-{uuid.uuid4().hex[:12]}"


def with_new_columns(spark: SparkSession, path: str, rows: DataFrame) -> str:
    """Add the columns that ``rows`` bring to the table under ``path``; returns the folder of its files.

    Called before rows are written: a column without rows yet reads as NULL, rows without their column would be lost.
    """
    table = find(spark, path)
    if table is None:
        return path
    known = {f.name: f.dataType.simpleString() for f in table.schema}
    changed = [f"{f.name} ({known[f.name]} to {f.dataType.simpleString()})" for f in rows.schema
               if known.get(f.name, f.dataType.simpleString()) != f.dataType.simpleString()]
    if changed:
        raise SchemaChange(f"{path}: columns change their type: {', '.join(changed)}")
    new = [f for f in rows.schema if f.name not in known]
    if new:
        note(spark, path, table._replace(schema=T.StructType([*table.schema, *new])))
    return table.folder
