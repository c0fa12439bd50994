"""Compress vectors to short codes: one codebook entry for each of a few consecutive parts.

Codebooks are fitted by rounds of assigning every part to its nearest entry and moving each entry
to the mean of its parts. All arithmetic is on integers, so results don't depend on how rows are
spread over tasks.

Assigning goes through a grid: a part's components, divided by the cell size, name its cell. The
first part met in a cell decides which entries can be nearest anywhere in it. Seen from the
centre, every entry has a least and a greatest distance across the cell's box; an entry stays
only if, somewhere in the box, it can be as near as the entry nearest to the centre. Later parts
of the cell are compared with these few entries only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.session import stored

#: Components are held within this bound, so that sums of their squares fit 64 bits.
MOST = 1 << 28
#: Cells that a task remembers for each part; when full, it starts afresh.
REMEMBERED = 1 << 16
#: Parts that are compared in one go.
STEP = 1 << 13


class Cells:
    """Nearest entries of one codebook, remembered by grid cell."""

    def __init__(self, codebook: np.ndarray, size: int) -> None:
        self.book, self.size = codebook, size
        #: Sum of the absolute differences of each two entries.
        self.apart = np.stack([np.abs(codebook - entry).sum(axis=1) for entry in codebook])
        self.known: dict[bytes, np.ndarray] = {}

    def _candidates(self, cells: np.ndarray) -> list[np.ndarray]:
        """For each cell the entries that aren't farther than another one all over its box.

        Moving from the centre by up to half a cell in each component changes the difference of
        two entries' squared distances by at most the cell size times their absolute
        differences. Everything is doubled to keep half cells whole.
        """
        centres = 2 * cells * self.size + self.size - 1
        away = ((centres[:, None, :] - 2 * self.book) ** 2).sum(axis=2)
        nearest = away.argmin(axis=1)
        lead = away - away[np.arange(len(cells)), nearest][:, None]
        return [np.flatnonzero(row) for row in lead <= 4 * (self.size - 1) * self.apart[nearest]]

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index and squared distance of each part's nearest entry, ties to the lower index."""
        index, error = np.empty(len(parts), np.int64), np.empty(len(parts), np.int64)
        for at in range(0, len(parts), STEP):
            step = parts[at : at + STEP]
            cells = step // self.size
            names = [cell.tobytes() for cell in cells]
            fresh = {name: i for i, name in enumerate(names) if name not in self.known}
            if len(self.known) + len(fresh) > REMEMBERED:
                self.known.clear()
                fresh = {name: i for i, name in enumerate(names)}
            where = list(fresh.values())
            for a in range(0, len(where), 256):
                self.known.update(zip(list(fresh)[a : a + 256], self._candidates(cells[where[a : a + 256]])))
            entries = [self.known[name] for name in names]
            counts = np.fromiter(map(len, entries), np.int64, len(entries))
            # Parts with about as many candidates are compared together.
            order = np.argsort(counts, kind="stable")
            for rows in np.array_split(order, max(1, int(counts.sum()) // STEP)):
                if not len(rows):
                    continue
                begins = np.cumsum(counts[rows]) - counts[rows]
                entry = np.concatenate([entries[i] for i in rows])
                away = ((np.repeat(step[rows], counts[rows], axis=0) - self.book[entry]) ** 2).sum(axis=1)
                least = np.minimum.reduceat(away, begins)
                first = np.where(away == np.repeat(least, counts[rows]), entry, len(self.book))
                index[at + rows], error[at + rows] = np.minimum.reduceat(first, begins), least
        return index, error


def _whole_numbers(scale: int):
    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Vectors of finite components as little-endian 32-bit integers."""
        for batch in rows:
            vectors = batch.column("embedding")
            lengths = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            flat = vectors.filter(pa.array(lengths > 0)).flatten().to_numpy(zero_copy_only=False)
            owner = np.repeat(np.flatnonzero(lengths > 0), lengths[lengths > 0])
            usable = lengths > 0
            usable[owner[~np.isfinite(flat)]] = False
            whole = np.clip(np.floor(flat[usable[owner]] * scale), -MOST, MOST).astype("<i4")
            kept, ends = batch.filter(pa.array(usable)), np.cumsum(lengths[usable])
            data = [whole[b - n : b].tobytes() for b, n in zip(ends, lengths[usable])]
            yield pa.RecordBatch.from_arrays(
                [kept.column("vec_id"), kept.column("label"), pa.array(lengths[usable], pa.int32()), pa.array(data, pa.binary())],
                ["vec_id", "label", "width", "vector"],
            )

    return run


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(vectors.to_pylist()), "<i4").reshape(-1, width).astype(np.int64)


def _moved(vectors: DataFrame, books: np.ndarray, width: int, cell: int) -> np.ndarray:
    """The codebooks with each used entry at the rounded-down mean of its parts."""
    spark, (parts, entries, part_width) = vectors.sparkSession, books.shape
    sent = spark.sparkContext.broadcast(books)

    def sums(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sum and number of this task's parts by entry; only used entries."""
        cells = [Cells(book, cell) for book in sent.value]
        total = np.zeros((parts * entries, part_width + 1), np.int64)
        for batch in rows:
            data = _matrix(batch.column("vector"), width).reshape(-1, parts, part_width)
            for p in range(parts):
                index, _ = cells[p].nearest(data[:, p])
                np.add.at(total, p * entries + index, np.c_[data[:, p], np.ones(len(data), np.int64)])
        used = np.flatnonzero(total[:, -1])
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(column) for column in total[used].T)], names)

    names = ["entry", *(f"s{i}" for i in range(part_width)), "n"]
    combined = vectors.select("vector").mapInArrow(sums, ", ".join(f"{n} long" for n in names)).groupBy("entry").agg(*[F.sum(n).alias(n) for n in names[1:]])
    found = np.array([tuple(r) for r in combined.collect()], np.int64).reshape(-1, len(names))  # a row for each used entry
    sent.destroy()
    moved = books.reshape(-1, part_width).copy()
    moved[found[:, 0]] = found[:, 1:-1] // found[:, -1:]
    return moved.reshape(books.shape)


def _empty(spark: SparkSession) -> tuple[DataFrame, np.ndarray]:
    return spark.createDataFrame([], "vec_id long, label long, codes array<int>, error long"), np.empty((0, 0, 0), np.int64)


def compress(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024, cell: int = 32) -> tuple[DataFrame, np.ndarray]:
    """Codes of all ``vectors(vec_id, embedding, label)`` and the codebooks they refer to.

    A component x counts as the integer floor(``scale`` * x), held within 2^28 on both sides.
    Codebooks start as the parts of the ``entries`` vectors with the least ``vec_id`` (ties by
    components) and are moved ``rounds`` times; entries that no part uses stay where they are.
    Returns a table ``vec_id, label, codes, error``, with the squared distances summed over the
    parts as ``error``, and an array of codebooks by part, entry and component.

    Vectors that are null or empty, hold null or non-finite components, or differ in length from
    the most common length (which ``parts`` must divide) are left out. Repeated rows stay
    repeated and weigh as often. With fewer vectors than ``entries``, codebooks are as small.
    ``cell`` is the size of grid cells; it changes no result. Other columns are ignored.
    """
    spark = vectors.sparkSession
    chosen = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>"))
    whole = stored(chosen.mapInArrow(_whole_numbers(scale), "vec_id long, label long, width int, vector binary"), "vector_codes")
    common = whole.groupBy("width").count().orderBy(F.desc("count"), "width").first()
    if common is None:
        return _empty(spark)
    width = common.width
    if width % parts:
        raise ValueError(f"vectors of {width} components can't be cut into {parts} equal parts")
    whole = whole.where(F.col("width") == width)
    first = whole.orderBy(F.col("vec_id").asc_nulls_last(), "vector").select("vector").limit(entries).collect()
    books = np.stack([np.frombuffer(r.vector, "<i4") for r in first]).astype(np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)
    for _ in range(rounds):
        books = _moved(whole, books, width, cell)
    sent = spark.sparkContext.broadcast(books)

    def code(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = [Cells(book, cell) for book in sent.value]
        for batch in rows:
            data = _matrix(batch.column("vector"), width).reshape(-1, parts, width // parts)
            index, error = (np.stack(x, axis=1) for x in zip(*(c.nearest(data[:, p]) for p, c in enumerate(cells))))
            codes = pa.ListArray.from_arrays(pa.array(np.arange(0, index.size + 1, parts), pa.int32()), pa.array(index.ravel().astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), codes, pa.array(error.sum(axis=1))], ["vec_id", "label", "codes", "error"])

    return whole.mapInArrow(code, "vec_id long, label long, codes array<int>, error long"), books
