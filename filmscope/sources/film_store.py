"""A films table that changes are merged into, at a cost that follows the changes and not the table."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmscope.plans import cleaning, updates
from filmscope.sources import versions
from filmscope.sources.catalog import RAW_CATALOG_SCHEMA

#: Catalog lines to a bucket, on average, and the fewest buckets.
BUCKET_LINES, FEWEST_BUCKETS = 2_000_000, 16


class FilmStore:
    """Films in buckets by a hash of their id, in the folder ``path``.

    A merge reads and rewrites only the buckets that have a changed title.  Readers see all of a merge or nothing of it,
    and one that dies halfway leaves the table as it was.  Beside the films lie, in the same buckets, the language and
    overview that the catalog has for each id, as changes come without them.

    A store without films starts from ``catalog`` at its first merge.  ``lines`` is the number of catalog lines, if it is known.
    """

    def __init__(self, spark: SparkSession, path: str, catalog: DataFrame | None = None, lines: int | None = None):
        self.spark, self.path, self.catalog, self.lines = spark, path, catalog, lines

    def _buckets(self) -> int:
        return next((number for _, number in versions.parts(self.spark, self.path).values()), 0)

    def create(self, raw: DataFrame, winners: DataFrame | None = None) -> None:
        """Fill the store with the films of a raw catalog, unless it has films already.

        With ``winners``, films are written as they are after these changes, so that none is written twice.
        """
        if self._buckets():
            return
        buckets = max(FEWEST_BUCKETS, -(-(raw.count() if self.lines is None else self.lines) // BUCKET_LINES))
        written = self._write("texts", updates.catalog_texts(raw), buckets)
        films = cleaning.clean_feature_films(raw)
        if winners is not None:
            films = updates.films_after_updates(films, winners, versions.read_folders(self.spark, list(written.values()), updates.TEXTS_SCHEMA))
        written |= self._write("films", films, buckets)
        versions.commit(self.spark, self.path, [("all", self.path, buckets)] + [(name, folder, buckets) for name, folder in written.items()])

    def _bucket(self, buckets: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(buckets)).cast("int")

    def _write(self, kind: str, rows: DataFrame, buckets: int) -> dict[str, str]:
        """Write rows to new folders, and return that of each bucket that has any."""
        folder = f"{self.path}/{kind}-{uuid.uuid4().hex}"
        # Rebalancing gives a bucket few files, and splits one that holds an id with very many lines.
        rows.withColumn("bucket", self._bucket(buckets)).hint("rebalance", "bucket").write.partitionBy("bucket").parquet(folder)
        names = [name for name in versions.names(self.spark, folder) if name.startswith("bucket=")]
        return {f"{kind}/{name.removeprefix('bucket=')}": f"{folder}/{name}" for name in names}

    def _read(self, kind: str, parts: dict, buckets: list[int] | None = None) -> DataFrame:
        wanted = None if buckets is None else {f"{kind}/{b}" for b in buckets}
        folders = [folder for name, (folder, _) in parts.items() if name.startswith(f"{kind}/") and (wanted is None or name in wanted)]
        return versions.read_folders(self.spark, folders, updates.FILMS_SCHEMA if kind == "films" else updates.TEXTS_SCHEMA)

    def films(self) -> DataFrame:
        """The films as of the last merge."""
        return self._read("films", versions.parts(self.spark, self.path))

    def texts(self, buckets: list[int]) -> DataFrame:
        """Each id that the catalog has in these buckets, with its texts."""
        return self._read("texts", versions.parts(self.spark, self.path), buckets)

    def merge(self, winners: DataFrame) -> list[int]:
        """Merge each title's winning change; merging it again changes nothing.  Returns the buckets rewritten."""
        parts, buckets = versions.parts(self.spark, self.path), self._buckets()
        if not buckets and self.catalog is not None:
            self.create(self.catalog, winners)
            return list(range(self._buckets()))
        touched = sorted(r[0] for r in winners.select(self._bucket(buckets)).distinct().collect())
        if touched:
            films, texts = (self._read(kind, parts, touched) for kind in ("films", "texts"))
            written = self._write("films", updates.films_after_updates(films, winners, texts), buckets)
            kept = {name: folder for name, (folder, _) in parts.items() if name not in {f"films/{b}" for b in touched}}
            versions.commit(self.spark, self.path, [(name, folder, buckets) for name, folder in (kept | written).items()])
        return touched
