"""Table sinks: keyed upserts, per-tenant versioned tables, snapshot logs and exports.

Plain Parquet has no MERGE, and Spark cannot overwrite a path it is reading.
Tables here are therefore written as new versions next to the old ones and
never rewritten in place:

* :class:`TenantTable` keeps one version folder per write; each version lists
  the tenants it replaces, and readers take each tenant from its newest
  version.  Replacing one tenant rewrites only that tenant's rows, a tenant
  emptied by a run reads as empty, and rerunning a load writes an identical
  version.
* :func:`append_snapshot` adds one partition per snapshot time and leaves
  existing ones alone, so replays are harmless.

Metadata (listing versions, reading the small tenant lists) runs on the
driver through the Hadoop file system of the path, so it works on any
storage the cluster mounts.
"""

from __future__ import annotations

import json
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


# ----------------------------------------------------------------------------------------------
# scratch space

def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, used for checkpoints and intermediate files.

    Read from the context or ``spark.checkpoint.dir``.  Only a local-mode
    session without one gets a private temporary folder; on a cluster the
    setting is required.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.checkpoint.dir", None)
        if not base:
            if not sc.master.startswith("local"):
                raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
            base = tempfile.mkdtemp(prefix="ticketlens-")
        sc.setCheckpointDir(base)
        base = sc.getCheckpointDir()
    return base.rstrip("/")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new folder name for intermediate files under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a step's result to the shared checkpoint folder and read it back, which cuts its lineage."""
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def _list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file that appears only when it is whole."""
    fs, p = _fs(spark, path)
    part = spark._jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(part, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    fs.rename(part, p)


def _read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        reader = spark._jvm.java.io.BufferedReader(spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


# ----------------------------------------------------------------------------------------------
# upserts

def keyed_upsert(target: DataFrame | None, updates: DataFrame, keys: list[str],
                 order_col: str | None = None, as_of: str | None = None) -> DataFrame:
    """Insert new keys and overwrite matched ones; the last update of a key wins.

    ``order_col`` orders repeated keys inside ``updates`` (largest wins).  With
    ``as_of``, rows carry ``created_at`` (kept from the target on update) and
    ``updated_at`` (moved to ``as_of`` on every inserted or updated row).
    """
    cols = [c for c in updates.columns if c not in ("created_at", "updated_at")]
    if order_col is not None:
        w = Window.partitionBy(*keys).orderBy(F.desc(order_col))
        updates = updates.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
    else:
        updates = updates.dropDuplicates(keys)
    ts = F.to_timestamp_ntz(F.lit(as_of)) if as_of is not None else None
    u = updates.select(*cols)
    if ts is not None:
        u = u.withColumn("updated_at", ts).withColumn("created_at", ts)
    if target is None:
        return u
    t = target.join(u.select(*keys), keys, "left_anti")
    if ts is not None:
        kept = target.select(*keys, "created_at")
        u = (u.drop("created_at").join(kept.withColumnRenamed("created_at", "_c"), keys, "left")
             .withColumn("created_at", F.coalesce("_c", ts)).drop("_c"))
    return t.unionByName(u.select(*t.columns))


# ----------------------------------------------------------------------------------------------
# per-tenant versioned tables

class VersionedTable:
    """A partitioned table whose partitions are replaced by new versions, never edited in place.

    Each write makes a version folder of its own with only the partitions it
    replaces.  ``_partitions.json`` is put there last and says for every
    partition of the table which version holds it, so readers need the newest
    one alone.  A write that died has no such file: it is ignored, and the next
    attempt takes another folder.  A replaced partition with no rows reads as
    empty.  Superseded versions stay until the owner of the folder removes them.
    """

    def __init__(self, spark: SparkSession, root: str, partition_cols: list[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.partition_cols = list(partition_cols)

    def _newest(self) -> str | None:
        """The newest version that was written to its end."""
        return next((d for d in reversed(_list_dirs(self.spark, self.root))
                     if d.startswith("v") and _exists(self.spark, f"{self.root}/{d}/_partitions.json")), None)

    def exists(self) -> bool:
        return self._newest() is not None

    def _latest(self) -> dict[tuple, str]:
        newest = self._newest()
        if newest is None:
            return {}
        return {tuple(part): v for part, v in
                json.loads(_read_text(self.spark, f"{self.root}/{newest}/_partitions.json"))}

    def _new_version(self) -> str:
        newest = self._newest()
        return f"v{int(newest[1:9]) + 1 if newest else 1:08d}-{uuid.uuid4().hex[:12]}"

    def _commit(self, version: str, held: dict[tuple, str]) -> str:
        path = f"{self.root}/{version}"
        _write_text(self.spark, f"{path}/_partitions.json", json.dumps([[list(p), v] for p, v in sorted(held.items())]))
        return path

    def replace_all(self, df: DataFrame) -> str:
        """Write ``df`` as the whole table: partitions that it has no rows for become empty."""
        version = self._new_version()
        df.write.mode("errorifexists").partitionBy(*self.partition_cols).parquet(f"{self.root}/{version}")
        found = [()]
        for column in self.partition_cols:
            found = [(*part, d.partition("=")[2]) for part in found
                     for d in _list_dirs(self.spark, self._path(version, part)) if d.startswith(f"{column}=")]
        return self._commit(version, {part: version for part in found})

    def _path(self, version: str, part: tuple) -> str:
        return "/".join([f"{self.root}/{version}"] + [f"{c}={v}" for c, v in zip(self.partition_cols, part)])

    def replace(self, df: DataFrame, partitions: list[tuple] | None = None) -> str:
        """Write ``df`` as the new contents of ``partitions`` (default: those present in ``df``)."""
        cols = self.partition_cols
        if partitions is None:
            partitions = [tuple(r) for r in df.select(*cols).distinct().collect()]
        partitions = sorted({tuple(str(x) for x in p) for p in partitions})
        version = self._new_version()
        key = F.concat_ws("\u0001", *[F.col(c).cast("string") for c in cols])
        wanted = ["\u0001".join(p) for p in partitions]
        df.where(key.isin(wanted)).write.mode("errorifexists").partitionBy(*cols).parquet(f"{self.root}/{version}")
        return self._commit(version, self._latest() | {p: version for p in partitions})

    def read(self, partitions: list[tuple] | None = None) -> DataFrame | None:
        """Rows of every partition (or of the given ones) from their newest versions; None when empty."""
        latest = self._latest()
        if partitions is not None:
            want = {tuple(str(x) for x in p) for p in partitions}
            latest = {p: v for p, v in latest.items() if p in want}
        by_version: dict[str, list[str]] = {}
        for part, v in latest.items():
            path = self._path(v, part)
            if _exists(self.spark, path):
                by_version.setdefault(v, []).append(path)
        parts = [self.spark.read.option("basePath", f"{self.root}/{v}").parquet(*paths)
                 for v, paths in sorted(by_version.items())]
        if not parts:
            return None
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


class TenantTable(VersionedTable):
    """A table partitioned by tenant: a load replaces the tenants it ran for and no others."""

    def __init__(self, spark: SparkSession, root: str, tenant_col: str = "region_schema"):
        super().__init__(spark, root, [tenant_col])
        self.tenant_col = tenant_col

    def replace_tenants(self, df: DataFrame, tenants: list[str] | None = None) -> str:
        return self.replace(df, None if tenants is None else [(t,) for t in tenants])

    def replace_rows(self, df: DataFrame, tenant: str, predicate) -> str:
        """Replace the rows of one tenant that match ``predicate`` (for example one event) with ``df``."""
        current = self.read([(tenant,)])
        new = df.where(F.col(self.tenant_col) == tenant)
        if current is not None:
            keep = current.where(~F.coalesce(predicate, F.lit(False)))
            new = keep.unionByName(new.select(*keep.columns))
        # cut the lineage to the version being replaced before writing the next one
        checkpoint_root(self.spark)
        new = new.checkpoint(eager=True)
        return self.replace(new, [(tenant,)])


# ----------------------------------------------------------------------------------------------
# snapshot history

def append_snapshot(snapshot: DataFrame, root: str, label: str) -> str:
    """Add one snapshot partition ``run=<label>``; an existing partition is left as it is."""
    spark = snapshot.sparkSession
    path = f"{root.rstrip('/')}/run={label}"
    if _exists(spark, f"{path}/_SUCCESS"):
        return path
    snapshot.write.mode("overwrite").parquet(path)
    return path


def snapshot_labels(spark: SparkSession, root: str) -> list[str]:
    """Labels of the snapshots that were written to their end, in order."""
    return [d.removeprefix("run=") for d in _list_dirs(spark, root) if d.startswith("run=")
            and _exists(spark, f"{root.rstrip('/')}/{d}/_SUCCESS")]


def read_snapshots(spark: SparkSession, root: str, keep_history: bool = True, labels: list[str] | None = None) -> DataFrame:
    """All snapshots, those with the given ``labels``, or only the latest run when history is off."""
    runs = snapshot_labels(spark, root) if labels is None else labels
    if not runs:
        raise FileNotFoundError(f"no snapshot under {root}")
    chosen = runs if keep_history else runs[-1:]
    return spark.read.parquet(*[f"{root.rstrip('/')}/run={r}" for r in chosen])


# ----------------------------------------------------------------------------------------------
# exports and relational tables

def export_report(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Write one report as its own dataset: parquet, json, or csv with a header.

    CSV cannot hold nested values, so lists, maps and structs are written as JSON text.
    """
    if fmt == "csv":
        nested = {"array", "map", "struct"}
        flat = df.select(*[F.to_json(c).alias(c) if df.schema[c].dataType.typeName() in nested else F.col(c)
                           for c in df.columns])
        flat.write.mode("errorifexists").option("header", True).csv(path)
    elif fmt == "json":
        df.write.mode("errorifexists").json(path)
    else:
        df.write.mode("errorifexists").parquet(path)
    return path


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append", properties: dict | None = None) -> None:
    """Write a clean table to a relational database."""
    df.write.jdbc(url, table, mode=mode, properties=properties or {})


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    """Read a relational table as a DataFrame."""
    return spark.read.jdbc(url, table, properties=properties or {})
