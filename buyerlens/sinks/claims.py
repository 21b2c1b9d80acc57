"""Files that exactly one of several writers can put in place.

A file is first written whole under a name of the writer's own and then given its
final name in one step that fails if the name is taken. So readers see either no file
or a complete one, and of writers that race for a name one wins and the others know it.

The step is atomic on HDFS and the stores that follow its rules for renames (such as ABFS
and GCS with hierarchical names), and on local and network drives, where it is a hard link.
Plain object stores rename by copying, which is not atomic: two writers can both win
there. Keep the files of concurrent writers on one of the former.
"""

from __future__ import annotations

import os

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def put_once(spark: SparkSession, draft: str, target: str, text: str) -> bool:
    """Write ``text`` to ``draft`` and move it to ``target``; False if ``target`` exists already."""
    hadoop, conf = spark._jvm.org.apache.hadoop.fs, spark._jsc.hadoopConfiguration()
    source, final = hadoop.Path(draft), hadoop.Path(target)
    fs = final.getFileSystem(conf)
    fs.mkdirs(final.getParent())
    out = fs.create(source, False)
    out.write(bytearray(text.encode()))
    out.close()
    if fs.getScheme() == "file":
        return _link(source.toUri().getPath(), final.toUri().getPath())
    return _rename(spark, source, final)


def _link(draft: str, target: str) -> bool:
    try:
        os.link(draft, target)
    except FileExistsError:
        return False
    return True


def _rename(spark: SparkSession, source, final) -> bool:
    hadoop, conf = spark._jvm.org.apache.hadoop.fs, spark._jsc.hadoopConfiguration()
    no_overwrite = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
    try:
        hadoop.FileContext.getFileContext(final.toUri(), conf).rename(source, final, no_overwrite)
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() != "FileAlreadyExistsException":
            raise
        return False
    return True
