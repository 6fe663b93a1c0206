"""Tables that a job keeps for itself in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedyard.runtime import work_dir


class WorkTable:
    """A written copy of a DataFrame, for results that several later steps read."""

    def __init__(self, df: DataFrame, name: str) -> None:
        self.path = work_dir(df.sparkSession, name)
        df.write.parquet(self.path)
        self.rows = df.sparkSession.read.schema(df.schema).parquet(self.path)

    def remove(self) -> None:
        """Delete the copy, once nothing reads it any more."""
        spark = self.rows.sparkSession
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
