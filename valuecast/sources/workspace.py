"""Where jobs store what they produce.

A workspace is a folder of Parquet tables, versioned datasets, saved models
and append-only registry tables. Its root comes from the session setting
``valuecast.workspace.dir``; without it, the SQL warehouse folder is used.
Each input folder gets its own sub-workspace so that runs over different
inputs never mix.

Lineage is cut with ``DataFrame.checkpoint`` into the folder named by
``spark.checkpoint.dir``; when the session names none, a folder inside the
workspace is used.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

# Each append writes a folder of its own, so jobs that append at once never share one.
ENTRY = "entry-"
# So does each replacement; the newest finished one is current, and results read before stay readable.
RUN = "run"
WORKSPACE_SETTING = "valuecast.workspace.dir"


def _base_dir(spark: SparkSession) -> str:
    base = spark.conf.get(WORKSPACE_SETTING, None)
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir")
    return base.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Return the session's checkpoint folder, setting ``fallback`` only when none is named.

    The folder named by ``spark.checkpoint.dir`` wins; without it, ``fallback``
    (by default a folder under the workspace root) is used.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    named = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    sc.setCheckpointDir(named or fallback or f"{_base_dir(spark)}/valuecast/_checkpoints")
    return sc.getCheckpointDir()


def new_name(prefix: str) -> str:
    """A name that no other run has and that sorts by time."""
    return f"{prefix}_{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}_{uuid.uuid4().hex[:6]}"


def written(df: DataFrame) -> DataFrame:
    """``df`` as a table under the checkpoint folder, for steps that read the same rows several times.

    Nothing stays in memory, and losing an executor costs only the tasks it was running.
    """
    path = f"{ensure_checkpoint_dir(df.sparkSession).rstrip('/')}/rows-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Workspace:
    """Storage root of one input folder's outputs."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_input(cls, spark: SparkSession, tables_dir: str) -> "Workspace":
        """The workspace that belongs to an input folder."""
        absolute = os.path.abspath(tables_dir) if "://" not in tables_dir else tables_dir
        tag = re.sub(r"[^A-Za-z0-9_.-]", "_", os.path.basename(absolute.rstrip("/")) or "input")
        digest = hashlib.sha1(absolute.encode("utf-8")).hexdigest()[:10]
        return cls(spark, f"{_base_dir(spark)}/valuecast/{tag}-{digest}")

    # Paths ---------------------------------------------------------------
    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def table_path(self, name: str) -> str:
        return self.path("tables", name)

    def dataset_path(self, name: str, version: str) -> str:
        return self.path("datasets", name, version)

    def model_path(self, model: str, version: str) -> str:
        return self.path("models", model, version)

    def checkpoint_dir(self) -> str:
        return ensure_checkpoint_dir(self.spark, self.path("_checkpoints"))

    # Tables --------------------------------------------------------------
    def exists(self, path: str) -> bool:
        try:
            self.spark.read.parquet(path).schema
            return True
        except AnalysisException:
            return False

    def current(self, path: str) -> str | None:
        """Folder of the newest finished replacement of what is kept under ``path``."""
        sc = self.spark.sparkContext
        finished = sc._jvm.org.apache.hadoop.fs.Path(f"{path}/{RUN}_*/_SUCCESS")
        found = finished.getFileSystem(sc._jsc.hadoopConfiguration()).globStatus(finished) or []
        return max((f.getPath().getParent().toString() for f in found), default=None)

    def replace(self, df: DataFrame, path: str) -> DataFrame:
        """Make ``df`` the current content of ``path`` and return the stored rows."""
        folder = f"{path}/{new_name(RUN)}"
        df.write.parquet(folder)
        return self.spark.read.parquet(folder)

    def _files(self, name: str) -> str:
        """Where a table's files are: its current replacement, the folders of its appends, or the table folder itself."""
        entries = f"{self.table_path(name)}/{ENTRY}*"
        return self.current(self.table_path(name)) or (entries if self.exists(entries) else self.table_path(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self._files(name))

    def read_if_exists(self, name: str) -> DataFrame | None:
        path = self._files(name)
        return self.spark.read.parquet(path) if self.exists(path) else None

    def overwrite(self, df: DataFrame, name: str) -> DataFrame:
        """Replace a table with ``df`` and return the stored rows."""
        return self.replace(df, self.table_path(name))

    def append(self, df: DataFrame, name: str) -> DataFrame:
        """Add rows to a table that is only ever appended to, and return all of its rows."""
        df.write.parquet(f"{self.table_path(name)}/{ENTRY}{uuid.uuid4().hex}")
        return self.read(name)

    def write_once(self, df: DataFrame, name: str) -> bool:
        """Write ``df`` only if the table does not exist yet; return whether it was written."""
        path = self.table_path(name)
        if self.exists(path):
            return False
        df.write.mode("errorifexists").parquet(path)
        return True
