"""User-supplied Python code over DataFrames, always Arrow-batched.

Built-in column expressions are preferred everywhere; these wrappers are for
logic that only exists as Python. Each runs inside Spark tasks on Arrow
batches, whose values reach the user's code as plain Python objects: integers
stay integers beside NULLs, and NULL is ``None``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType, _parse_datatype_string


def scalar_udf(fn: Callable[[Any], Any], return_type: DataType | str, vectorized: bool = False):
    """Wrap a per-value function (or, with ``vectorized``, one from Series to Series) as a batched UDF."""
    if vectorized:
        return F.pandas_udf(fn, return_type)
    kind = to_arrow_type(_parse_datatype_string(return_type) if isinstance(return_type, str) else return_type)

    def apply(values: pa.Array) -> pa.Array:
        return pa.array([fn(v) for v in values.to_pylist()], kind)

    apply.__annotations__ = {"values": pa.Array, "return": pa.Array}
    return F.arrow_udf(apply, return_type)


def map_rows(df: DataFrame, column: str, fn: Callable[[Any], Any], name: str, return_type: DataType | str,
             keep: Sequence[str] | None = None) -> DataFrame:
    """Apply a per-value function as a mapper: one output value per row."""
    keep = list(keep) if keep is not None else [c for c in df.columns if c != name]
    return df.select(*keep, scalar_udf(fn, return_type)(F.col(column)).alias(name))


def filter_rows_by(df: DataFrame, column: str, predicate: Callable[[Any], bool]) -> DataFrame:
    """Apply a per-value function as a predicate: keep rows where it is true."""
    keep = scalar_udf(lambda v: bool(predicate(v)), "boolean")(F.col(column))
    return df.where(keep)


def generate(df: DataFrame, setup: Callable[[], Callable[[dict], Iterable[dict]]], schema: StructType | str,
             columns: Sequence[str] | None = None) -> DataFrame:
    """Apply a generator that emits zero or more rows per input row.

    ``setup`` runs once per task (load a model, compile a pattern, open a
    client) and returns the per-row generator, which gets each row as a dict
    and yields dicts with the fields of ``schema``.
    """
    src = df.select(*columns) if columns else df
    schema = _parse_datatype_string(schema) if isinstance(schema, str) else schema
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        emit = setup()
        for batch in batches:
            yield pa.RecordBatch.from_pylist([made for row in batch.to_pylist() for made in emit(row)], schema=arrow)

    return src.mapInArrow(run, schema)


def keyed_reduce(df: DataFrame, key: str, values: Sequence[str], fn: Callable[[tuple, tuple], tuple],
                 schema: StructType | str | None = None) -> DataFrame:
    """Reduce each key's values with an associative and commutative function.

    Two phases: tasks reduce each Arrow batch per key, like a combiner; the
    partial results are hash-partitioned and sorted by key and folded run by
    run. A hot key reaches its final task as one value per batch, and no task
    holds more than a batch. ``fn`` takes and returns tuples shaped like
    ``values``; ``schema`` is ``key`` followed by them.
    """
    src = df.select(key, *values)
    final = schema if schema is not None else src.schema
    final = _parse_datatype_string(final) if isinstance(final, str) else final
    partial_arrow, final_arrow = to_arrow_schema(src.schema), to_arrow_schema(final)

    def rows_of(batch: pa.RecordBatch) -> Iterator[tuple[Any, tuple]]:
        for key_value, *rest in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            yield key_value, tuple(rest)

    def as_batch(reduced: list[tuple[Any, tuple]], arrow: pa.Schema) -> pa.RecordBatch:
        columns = zip(*((k, *v) for k, v in reduced), strict=True) if reduced else [[]] * len(arrow)
        return pa.RecordBatch.from_arrays([pa.array(list(c), f.type) for c, f in zip(columns, arrow, strict=True)], schema=arrow)

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[Any, tuple] = {}
            for k, v in rows_of(batch):
                found[k] = fn(found[k], v) if k in found else v
            yield as_batch(list(found.items()), partial_arrow)

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: list[tuple[Any, tuple]] = []  # the run that may go on in the next batch
        for batch in batches:
            done = []
            for k, v in rows_of(batch):
                if last and last[0][0] == k:
                    last = [(k, fn(last[0][1], v))]
                else:
                    done += last
                    last = [(k, v)]
            yield as_batch(done, final_arrow)
        yield as_batch(last, final_arrow)

    return src.mapInArrow(combine, src.schema).repartition(key).sortWithinPartitions(key).mapInArrow(fold, final)


def balanced_chunks(n: int, max_size: int) -> list[tuple[int, int]]:
    """Split n rows into the fewest chunks of at most ``max_size``, sizes differing by at most one.

    So every chunk has at least two rows whenever n is at least two.
    """
    if n <= 0:
        return []
    k = -(-n // max_size)
    base, extra = divmod(n, k)
    bounds, start = [], 0
    for i in range(k):
        size = base + (1 if i < extra else 0)
        bounds.append((start, start + size))
        start += size
    return bounds


def batched_call(df: DataFrame, columns: Sequence[str], call: Callable[[list[dict]], Sequence[Any]], name: str,
                 return_type: str, max_batch: int = 50, keep: Sequence[str] | None = None) -> DataFrame:
    """Call an external service once per batch of rows and attach its answers.

    Rows are sent in batches of at most ``max_batch`` (and at least two when a
    task has two or more rows); the reply must hold exactly one answer per
    row, in order, or the task fails. Tasks may be retried, so ``call``
    must be safe to repeat.
    """
    keep = list(keep) if keep is not None else list(df.columns)
    src = df.select(*dict.fromkeys([*keep, *columns]))
    out_schema = StructType(list(src.schema.fields)).add(name, _parse_datatype_string(return_type))

    arrow = to_arrow_schema(out_schema)

    def answered(rows: list[dict]) -> pa.RecordBatch:
        reply = list(call([{c: r[c] for c in columns} for r in rows]))
        if len(reply) != len(rows):
            raise ValueError(f"batched call returned {len(reply)} answers for {len(rows)} rows")
        return pa.RecordBatch.from_pylist([{**r, name: a} for r, a in zip(rows, reply, strict=True)], schema=arrow)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[dict] = []
        for batch in batches:
            waiting += batch.to_pylist()
            sent = 0
            while len(waiting) - sent >= max_batch + 2:  # so that the rest is never a single row
                yield answered(waiting[sent: sent + max_batch])
                sent += max_batch
            waiting = waiting[sent:]
        for lo, hi in balanced_chunks(len(waiting), max_batch):
            yield answered(waiting[lo:hi])

    return src.mapInArrow(run, out_schema)


def accept_all(rows: list[dict]) -> list[bool]:
    """A check that accepts every row; the default address check."""
    return [True] * len(rows)
