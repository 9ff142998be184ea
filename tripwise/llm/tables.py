"""Results of one step, written once for the steps that follow."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from tripwise.sources.scratch import shared_folder

# The folder of each result that this process wrote and still refers to.
_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder as Parquet and return what reads it back.

    Unlike a checkpoint, which computes the last stage a second time for its files, the
    rows are computed once. Small files are read back in few tasks.
    """
    path = shared_folder(df.sparkSession, "step")
    df.write.parquet(path)
    result = df.sparkSession.read.schema(df.schema).parquet(path)
    _FOLDERS[result] = path
    return result


def discard(*results: DataFrame) -> None:
    """Delete the files of results of ``stored`` that nothing reads any more."""
    for result in results:
        context = result.sparkSession.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(_FOLDERS.pop(result))
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
