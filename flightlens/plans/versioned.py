"""Stored state for incremental jobs: immutable folders plus a commit log.

Every write goes to a new folder; a commit (``<root>/log/<seq>.json``, written
to a temporary name and then renamed, so it appears whole or not at all) names
the folders that make up the current state and the batch ids already applied. A job stopped midway
leaves only uncommitted folders, which readers ignore, so re-running a batch
after a failure yields the same state as one clean run, and re-applying a
committed batch changes nothing. Nothing is ever deleted.

A table is a list of folders, or a map from hash bucket to such a list when
updates replace only the rows of some keys.
"""

from __future__ import annotations

import json
import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LOG = "log"
BUCKETS = 32  # fixed once states are stored: it decides where a key's rows lie


def _numbered(batch_id: str) -> tuple[str, int]:
    """``load-7`` is number 7 of ``load``; an id without a number stands alone."""
    series, _, number = batch_id.rpartition("-")
    return (series, int(number)) if series and number.isdecimal() and str(int(number)) == number else (batch_id, -1)


def _spans_with(spans: list[list[int]], number: int) -> list[list[int]]:
    """The sorted ``[first, last]`` spans after adding ``number``; neighbours join, so the log stays short."""
    joined: list[list[int]] = []
    for first, last in sorted([*spans, [number, number]]):
        if joined and first <= joined[-1][1] + 1:
            joined[-1][1] = max(joined[-1][1], last)
        else:
            joined.append([first, last])
    return joined


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _level(folder: str) -> int:
    """How often the rows of a folder have been merged."""
    found = re.search(r"/level-(\d+)-[0-9a-f]+$", folder)
    return int(found[1]) if found else 0


def _bucket(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS))


def buckets_of(rows: DataFrame, key: str) -> list[str]:
    """The hash buckets (at most ``BUCKETS``) in which the keys of ``rows`` lie."""
    return [str(row[0]) for row in rows.select(_bucket(key)).distinct().collect()]


class VersionedState:
    """The commit log of one incremental job's state under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._latest: dict | None = None
        self._loaded = False

    def _committed_sequences(self) -> list[int]:
        fs, log = _hadoop_path(self.spark, f"{self.root}/{LOG}")
        if not fs.exists(log):
            return []
        seqs = []
        for status in fs.listStatus(log):
            name = status.getPath().getName()
            if name.endswith(".json") and name[: -len(".json")].isdigit():
                seqs.append(int(name[: -len(".json")]))
        return sorted(seqs)

    def latest(self) -> dict:
        """The last committed entry: ``seq``, ``batches`` and ``tables``; empty state when none."""
        if not self._loaded:
            seqs = self._committed_sequences()
            if seqs:
                self._latest = json.loads(read_text(self.spark, f"{self.root}/{LOG}/{seqs[-1]:010d}.json"))
            else:
                self._latest = {"seq": 0, "batches": {}, "tables": {}}
            self._loaded = True
        return self._latest

    def applied(self, batch_id: str) -> bool:
        series, number = _numbered(batch_id)
        return any(first <= number <= last for first, last in self.latest()["batches"].get(series, []))

    def tables(self) -> dict:
        return self.latest()["tables"]

    def new_path(self, name: str) -> str:
        return f"{self.root}/{name}/{uuid.uuid4().hex}"

    def read(self, name: str, buckets: list[str] | None = None) -> DataFrame | None:
        """The named table of the current state, or only its ``buckets``; None if there are no rows to read."""
        paths = self.tables().get(name)
        if isinstance(paths, dict):
            paths = [path for bucket in (paths if buckets is None else buckets) for path in paths.get(bucket, [])]
        if not paths:
            return None
        paths = paths if isinstance(paths, list) else [paths]
        return self.spark.read.parquet(*paths)

    def write_buckets(self, name: str, rows: DataFrame, key: str) -> dict[str, list[str]]:
        """Write ``rows`` to new folders by hash of ``key``; returns the folder of each bucket that has rows."""
        path = self.new_path(name)
        bucketed = rows.withColumn("_bucket", _bucket(key))
        bucketed.hint("rebalance", "_bucket").write.partitionBy("_bucket").parquet(path)
        fs, folder = _hadoop_path(self.spark, path)
        names = [status.getPath().getName() for status in fs.listStatus(folder) if status.isDirectory()]
        return {n.removeprefix("_bucket="): [f"{path}/{n}"] for n in sorted(names) if n.startswith("_bucket=")}

    def replaced_buckets(self, name: str, written: dict[str, list[str]]) -> dict[str, list[str]]:
        """Folders of table ``name`` when ``written`` takes the place of those buckets; the others stay as they are."""
        return {**self.tables().get(name, {}), **written}

    def appended_buckets(self, name: str, written: dict[str, list[str]]) -> dict[str, list[str]]:
        """Folders of table ``name`` when ``written`` adds rows to those buckets."""
        stored = self.tables().get(name, {})
        return {**stored, **{b: self._compacted(name, stored.get(b, []) + new) for b, new in written.items()}}

    def appended(self, name: str, new_folder: str, fan: int = 8) -> list[str]:
        """Folders of table ``name`` after adding ``new_folder``, merged level by level (see ``_compacted``)."""
        return self._compacted(name, list(self.tables().get(name, [])) + [new_folder], fan)

    def _compacted(self, name: str, folders: list[str], fan: int = 8) -> list[str]:
        """``folders`` with every ``fan`` of one level merged into one of the next.

        Reading hundreds of small folders gets slow. New ones have level 0, and only
        folders of the same level are merged, so a large old one is left alone until
        there are as many of its size. A row is thus rewritten once per level, which
        grows with the logarithm of the history. Merged folders stay on disk, no
        longer referenced by later commits.
        """
        level = min(map(_level, folders))
        same = [folder for folder in folders if _level(folder) == level]
        if len(same) < fan:
            return folders
        merged = f"{self.root}/{name}/level-{level + 1}-{uuid.uuid4().hex}"
        self.spark.read.parquet(*same).write.parquet(merged)
        return self._compacted(name, [folder for folder in folders if folder not in same] + [merged], fan)

    def commit(self, batch_id: str | list[str], tables: dict) -> dict:
        """Record a new state naming ``tables``; ``batch_id`` (one or several) joins the applied batches.

        Fails if another writer committed the same sequence number first.
        """
        prev = self.latest()
        batches = dict(prev["batches"])
        for series, number in map(_numbered, [batch_id] if isinstance(batch_id, str) else batch_id):
            batches[series] = _spans_with(batches.get(series, []), number)
        entry = {"seq": prev["seq"] + 1, "batches": batches, "tables": tables}
        final = f"{self.root}/{LOG}/{entry['seq']:010d}.json"
        staging = f"{self.root}/{LOG}/_staging-{uuid.uuid4().hex}"
        _write_text(self.spark, staging, json.dumps(entry))
        fs, src = _hadoop_path(self.spark, staging)
        _, dst = _hadoop_path(self.spark, final)
        if not fs.rename(src, dst):
            raise RuntimeError(f"commit {final} already exists: another writer advanced this state")
        self._latest = entry
        return entry


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _hadoop_path(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _hadoop_path(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
