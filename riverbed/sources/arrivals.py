"""A stored table as a stream of its rows in order of arrival.

A stored table says when each of its rows arrived, so a live job can be run
over it again as it ran the first time. Each micro-batch takes the rows of
the next stretch of arrival time; rows that arrived together stay together.
The offset is the arrival time up to which rows have been handed out, so a
restarted query goes on where its checkpoint left off.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from riverbed.sinks.topics import file_system
from riverbed.sources.tables import table_path

FORMAT = "riverbed_arrivals"
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


class ArrivalReader(DataSourceStreamReader):
    """Hands out the rows of one more stretch of arrival time whenever it is asked for the latest offset."""

    def __init__(self, path: str, arrival: str, stretch_us: int, schema: StructType):
        self.path, self.arrival, self.stretch_us, self.schema = path, arrival, stretch_us, schema
        self.position: int | None = None
        self.last: int | None = None

    def _table(self) -> ds.Dataset:
        store, path = file_system(self.path)
        return ds.dataset(path, format="parquet", filesystem=store)

    def _bounds(self) -> tuple[int, int]:
        """First and last arrival time, from the statistics of the files where they have them."""
        low, high = [], []
        for group in (g for f in self._table().get_fragments() for g in f.row_groups):
            found = (group.statistics or {}).get(self.arrival)
            if found is None:
                times = pc.min_max(self._table().to_table(columns=[self.arrival])[self.arrival]).as_py()
                low, high = [times["min"]], [times["max"]]
                break
            low.append(found["min"])
            high.append(found["max"])
        times = [t if t.tzinfo else t.replace(tzinfo=timezone.utc) for t in (min(low, default=None), max(high, default=None)) if t]
        return tuple((t - EPOCH) // timedelta(microseconds=1) for t in times) if times else (0, 0)

    def initialOffset(self) -> dict:
        return {"arrived": self._bounds()[0] - 1}

    def latestOffset(self) -> dict:
        if self.last is None:
            first, self.last = self._bounds()
            self.position = first - 1 if self.position is None else self.position
        self.position = max(self.position, min(self.position + self.stretch_us, self.last))
        return {"arrived": self.position}

    def partitions(self, start: dict, end: dict) -> Sequence[InputPartition]:
        # After a restart the engine first asks for the last planned micro-batch, which tells where to go on.
        self.position = max(end["arrived"], self.position or end["arrived"])
        wanted = self._range(start["arrived"], end["arrived"])
        return [InputPartition((f.path, [g.id for g in f.row_groups], start["arrived"], end["arrived"]))
                for whole in self._table().get_fragments(wanted) for f in whole.split_by_row_group(wanted)]

    def _range(self, after: int, until: int) -> pc.Expression:
        kind = self._table().schema.field(self.arrival).type
        low, high = (pa.scalar(t, pa.timestamp("us")).cast(kind) if kind.tz is None else pa.scalar(t, pa.timestamp("us", kind.tz)) for t in (after, until))
        return (pc.field(self.arrival) > low) & (pc.field(self.arrival) <= high)

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        path, groups, after, until = partition.value
        store, _ = file_system(self.path)
        part = ds.ParquetFileFormat().make_fragment(path, store, row_groups=groups)
        rows = part.scanner(schema=self._table().schema, columns=self.schema.names, filter=self._range(after, until))
        arrow = to_arrow_schema(self.schema)
        for batch in rows.to_batches():
            if batch.num_rows:
                yield batch.cast(arrow)


class ArrivalSource(DataSource):
    """Options: ``path``, ``arrival`` (a timestamp column that is never NULL) and ``stretch_us``."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return ArrivalReader(self.options["path"], self.options["arrival"], int(self.options["stretch_us"]), schema)


def arrivals_stream(spark: SparkSession, root: str, name: str, columns: Sequence[str], arrival: str, stretch: timedelta) -> DataFrame:
    """The rows of a stored table as they arrived, one ``stretch`` of arrival time per micro-batch.

    A query over it goes on until it is stopped; see ``run_to_end``.
    """
    spark.dataSource.register(ArrivalSource)
    path = table_path(root, name)
    schema = spark.read.parquet(path).select(*dict.fromkeys([*columns, arrival])).schema
    reader = spark.readStream.format(FORMAT).schema(schema).option("path", path).option("arrival", arrival)
    return reader.option("stretch_us", stretch // timedelta(microseconds=1)).load()


def run_to_end(query: StreamingQuery) -> None:
    """Wait until a query over stored arrivals has taken every row, then stop it."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
