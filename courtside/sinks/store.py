"""Parquet tables under one folder: append-new, overwrite, keyed replace, snapshot refresh.

Writes that depend on the table they replace are first stored as Parquet in the
session's shared checkpoint folder, so the rewrite neither reads files it is
deleting nor recomputes from scratch when an executor is lost.

Keyed replacement (delete every stored row of each incoming key, then insert
the new rows) rewrites only the partitions that hold affected keys: tables
written this way are partitioned by a hash bucket of the key and saved with
dynamic partition overwrite.

How a table is partitioned is declared once, in ``LAYOUTS``, and every job that
writes it follows that, so batch, incremental and streaming jobs can take turns
on one store.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.session import hadoop_path, staged

BUCKET = "_bucket"


class Layout(NamedTuple):
    """Partitions of a stored table: hash buckets of some columns, below the values of others."""

    bucket_by: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    buckets: int | None = None  # the store's number if not given
    never_null: str | None = None  # a column that every row has a value in


_BY_GAME, _BY_PLAYER = Layout(("GAME_ID",)), Layout(("PLAYER_ID",))
_BY_KNOWN_GAME = _BY_GAME._replace(never_null="GAME_ID")
_BY_SEASON_AND_TEAM = Layout(("TEAM_ID",), ("SEASON",), buckets=8, never_null="GAME_ID")

LAYOUTS = {
    "team_games": _BY_GAME,
    "game_log_lines": _BY_GAME,
    "player_boxscores": _BY_GAME,
    "team_boxscores": _BY_GAME,
    "player_boxscores_adv": _BY_GAME,
    "team_boxscores_adv": _BY_GAME,
    "game_results": _BY_GAME,
    "final_player_lines": _BY_GAME,
    "final_parts": _BY_KNOWN_GAME,
    "pending_finals": _BY_KNOWN_GAME,
    "quarantine_tabular": _BY_KNOWN_GAME,
    "advanced_load_fetches": _BY_KNOWN_GAME,
    "game_parts": _BY_KNOWN_GAME,
    "waiting_games": _BY_KNOWN_GAME,
    "team_stats": _BY_SEASON_AND_TEAM,
    "model_dataset": _BY_SEASON_AND_TEAM,
    "live_games": Layout(partition_by=("league_id",)),
    "player_career_season_stats": _BY_PLAYER,
    "player_career_totals": _BY_PLAYER,
}


def key_bucket(keys: Sequence[str], buckets: int) -> Column:
    """Stable hash bucket of the key columns."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


class TableStore:
    """Named Parquet tables under ``root`` (a folder every executor can reach)."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = 16):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets

    # -- locations --------------------------------------------------------

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        fs, p = hadoop_path(self.spark, self.path(name))
        if not fs.exists(p):
            return False
        # A table exists once it holds a data file; an empty write leaves only markers.
        files = fs.listFiles(p, True)
        while files.hasNext():
            name = files.next().getPath().getName()
            if not name.startswith(("_", ".")):
                return True
        return False

    # -- reads ------------------------------------------------------------

    def read(self, name: str, schema: T.StructType | str | None = None) -> DataFrame:
        """The stored table, or an empty one of ``schema`` when it was never written."""
        if self.exists(name):
            return self._without_blanks(name, self.spark.read.parquet(self.path(name))).drop(BUCKET)
        if schema is None:
            raise FileNotFoundError(self.path(name))
        return self.spark.createDataFrame([], schema)

    def _without_blanks(self, name: str, df: DataFrame) -> DataFrame:
        """``df`` without the rows of nulls that stand for partitions which lost all their rows."""
        if BUCKET not in df.columns:
            return df
        if column := self.layout(name).never_null:
            return df.where(F.col(column).isNotNull())
        places = {BUCKET, *self.layout(name).partition_by}
        return df.dropna("all", subset=[c for c in df.columns if c not in places])

    def read_partitions(self, name: str, touched: Sequence[tuple], schema: T.StructType) -> DataFrame:
        """Rows of the listed partitions, given by their values in the order of the layout."""
        if not self.exists(name) or not touched:
            return self.spark.createDataFrame([], schema)
        places = self.places(name)
        df = self.spark.read.parquet(self.path(name))
        # The values prune folders; the exact combinations are few, one per partition.
        for column, values in zip(places, zip(*touched)):
            df = df.where(F.col(column).isin(list(set(values))))
        scope = self.spark.createDataFrame(list(touched), ", ".join(f"{c} {df.schema[c].dataType.simpleString()}" for c in places))
        return self._without_blanks(name, df.join(F.broadcast(scope), places, "left_semi")).drop(BUCKET)

    # -- layout -----------------------------------------------------------

    def layout(self, name: str, keys: Sequence[str] = ()) -> Layout:
        """The declared layout of a table; any other table is bucketed by ``keys``."""
        return LAYOUTS.get(name, Layout(tuple(keys)))

    def places(self, name: str, keys: Sequence[str] = ()) -> list[str]:
        """Partition columns of a table."""
        layout = self.layout(name, keys)
        return [*layout.partition_by, *([BUCKET] if layout.bucket_by else [])]

    def placed(self, name: str, df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
        """``df`` with the bucket column that the table's layout asks for."""
        layout = self.layout(name, keys)
        return df.withColumn(BUCKET, key_bucket(layout.bucket_by, layout.buckets or self.buckets)) if layout.bucket_by else df

    # -- writes -----------------------------------------------------------

    def _stable(self, df: DataFrame) -> DataFrame:
        return staged(df, "stable")

    def _write(self, name: str, df: DataFrame, mode: str, keys: Sequence[str] = (), only_present: bool = False) -> None:
        """Write rows that have their bucket; ``only_present`` leaves partitions without new rows alone."""
        writer = df.write.mode(mode)
        if places := self.places(name, keys):
            writer = writer.partitionBy(*places)
        if only_present:
            writer = writer.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path(name))

    def overwrite(self, name: str, df: DataFrame, reads_self: bool = False) -> None:
        """Replace the whole table."""
        self._write(name, self.placed(name, self._stable(df) if reads_self else df), "overwrite")

    def append_new(self, name: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Append the rows whose key is not stored yet; returns the appended rows.

        Re-running with the same input appends nothing.
        """
        if self.exists(name):
            stored = self.spark.read.parquet(self.path(name)).select(*keys).distinct()
            df = df.join(stored, list(keys), "left_anti")
        fresh = self._stable(self.placed(name, df))
        self._write(name, fresh, "append")
        return fresh.drop(BUCKET)

    def replace_keys(
        self,
        name: str,
        df: DataFrame,
        keys: Sequence[str],
        schema: T.StructType | None = None,
        key_set: DataFrame | None = None,
        settled: bool = False,
    ) -> None:
        """Delete every stored row of each incoming key, then insert the incoming rows.

        ``key_set`` (key columns only) widens the deletion to keys that have no
        incoming row, so a key whose new version has no rows disappears. Only
        the hash-bucket partitions holding affected keys are rewritten. Spark
        leaves a partition alone that gets no row, so each rewritten bucket that
        would end up empty gets one row of nulls, which read() skips. ``settled`` says
        that both inputs are cheap to read again and don't come from the table itself.
        """
        if (layout := self.layout(name, keys)) and (set(layout.bucket_by) - set(keys) or layout.partition_by):
            raise ValueError(f"{name} is not stored by {', '.join(keys)}")
        incoming = self.placed(name, df, keys)
        doomed = incoming.select(*keys)
        if key_set is not None:
            doomed = doomed.unionByName(key_set.select(*keys))
        doomed = self.placed(name, doomed.distinct(), keys)
        if not self.exists(name):
            if schema is not None and incoming.isEmpty():
                return
            self._write(name, incoming, "overwrite", keys)
            return
        if not settled:
            incoming, doomed = self._stable(incoming), self._stable(doomed)
        # Affected buckets: at most ``self.buckets`` small integers.
        touched = [r[0] for r in doomed.select(BUCKET).distinct().collect()]
        if not touched:
            return
        stored = self.spark.read.parquet(self.path(name)).where(F.col(BUCKET).isin(touched))
        kept = stored.join(doomed.select(*keys), list(keys), "left_anti")
        merged = self._stable(kept.unionByName(incoming.select(*kept.columns)).dropna("all", subset=[c for c in kept.columns if c != BUCKET]))
        full = {r[0] for r in merged.select(BUCKET).distinct().collect()}
        if empty := [(b,) for b in touched if b not in full]:
            blanks = self.spark.createDataFrame(empty, f"{BUCKET} int")
            merged = merged.unionByName(blanks, allowMissingColumns=True)
        self._write(name, merged, "overwrite", keys, only_present=True)

    def replace_partitions(self, name: str, df: DataFrame, touched: Sequence[tuple] = ()) -> None:
        """Rewrite the partitions that ``df`` has rows in, and empty those of ``touched`` that it has none in.

        ``touched`` lists partitions by their values in the order of the layout. An emptied
        partition keeps one row of nulls, which the readers here skip.
        """
        places = self.places(name)
        out = self._stable(self.placed(name, df))
        if touched:
            full = {tuple(r) for r in out.select(*places).distinct().collect()}
            if empty := [tuple(t) for t in touched if tuple(t) not in full]:
                kinds = ", ".join(f"{c} {out.schema[c].dataType.simpleString()}" for c in places)
                out = out.unionByName(self.spark.createDataFrame(empty, kinds), allowMissingColumns=True)
        self._write(name, out, "overwrite", only_present=True)

    def export_csv(self, name: str, df: DataFrame) -> None:
        """Write a CSV table with a header row."""
        (
            df.write.mode("overwrite")
            .option("header", True)
            # Keep names exactly as landed: the CSV writer trims white space by default.
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(self.path(name))
        )
