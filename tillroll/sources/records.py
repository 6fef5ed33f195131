"""Records of quoted CSV files, read by many tasks in file order.

A quoted field may hold line ends, so a task that starts in the middle of a file cannot tell by itself whether its
first line starts a record.  The files are therefore read twice as plain lines, which Spark splits at any size.
The first pass counts, for each split, its quotes and the records that start in it, for either case.  From these few
numbers, in file order, follow the state and the record number at the start of every split, with which the second
pass puts lines together.  Only the pieces of records that reach over the end of a split are shuffled.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import ship_package

Split = tuple[int, int]  # hash of the file's path, first byte


class Place(NamedTuple):
    """Where a split stands: its number in file order, whether it starts inside quotes, and the records before it."""

    order: int
    quoted: bool
    before: int


def _by_split(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Split, pa.StringArray]]:
    """Lines in the order read, in runs that belong to one split."""
    for batch in batches:
        keys = np.stack([batch.column(c).to_numpy() for c in ("file", "start")])
        edges = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)))[:batch.num_rows]
        for a, b in zip(edges, np.append(edges[1:], batch.num_rows)):
            yield (int(keys[0, a]), int(keys[1, a])), batch.column("value").slice(a, b - a)


def _inside(lines: pa.StringArray, quoted: bool) -> tuple[np.ndarray, bool]:
    """Whether each line starts inside quotes, and whether the next one does."""
    odd = np.cumsum(np.append(int(quoted), pc.count_substring(lines, '"').to_numpy())) % 2 == 1
    return odd[:-1], bool(odd[-1])


def _filled(lines: pa.StringArray) -> np.ndarray:
    """Lines that are not blank; a blank one between records is no record."""
    return pc.not_equal(pc.ascii_rtrim(lines, "\r"), "").to_numpy(zero_copy_only=False)


def _survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each split, whether its quotes are odd, and the records that start in it if it starts outside or inside quotes."""
    found: dict[Split, list] = {}
    for split, lines in _by_split(batches):
        seen = found.setdefault(split, [False, 0, 0, lines[0].as_py()])
        odd, seen[0] = _inside(lines, seen[0])
        filled = _filled(lines)
        seen[1] += int((filled & ~odd).sum())
        seen[2] += int((filled & odd).sum())
    for (file, start), (odd, outside, inside, first) in found.items():
        yield pa.RecordBatch.from_pylist([{"file": file, "start": start, "odd": odd, "outside": outside, "inside": inside,
                                           "first": first if start == 0 else None}])


def _put_together(places: dict[Split, Place]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Whole records with their number; pieces of records that reach over a split also name the split."""
        split, place, quoted, number, held, partial, heading = None, None, False, 0, [], False, False
        rows: list[tuple[int, int | None, str]] = []

        def close(reaches_on: bool) -> None:
            nonlocal heading
            if held and not heading:
                rows.append((number, place.order if partial or reaches_on else None, "\n".join(held)))
            heading &= not held
            held.clear()

        def batch_of(rows):
            return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.string()))],
                                              ["record_no", "piece", "record"])

        for now, lines in _by_split(batches):
            if now != split:
                if split is not None:
                    close(quoted)
                split, place = now, places[now]
                quoted, number, partial, heading = place.quoted, place.before, place.quoted, split[1] == 0
            odd, quoted = _inside(lines, quoted)
            begins, text = (_filled(lines) & ~odd).tolist(), lines.to_pylist()
            for line, begin, inside in zip(text, begins, odd.tolist()):
                if begin:
                    close(False)
                    partial = False
                    number += 1
                    held.append(line)
                elif inside:
                    held.append(line)
            if rows:
                yield batch_of(rows)
                rows.clear()
        if split is not None:
            close(quoted)
        if rows:
            yield batch_of(rows)
    return run


def _path_hash(path: str) -> Column:
    """Spark gives paths with one or three slashes after the scheme."""
    return F.xxhash64(F.regexp_replace(path, r"^(\w+):/+", "$1:/"))


def csv_records(spark: SparkSession, path: str) -> tuple[list[str], DataFrame]:
    """Column names and records of the CSV files at ``path``, which all start with the same heading.

    Returns the names and a table of ``record_no``, from 1 in file order (by name, then position), and ``record``, the text
    of one record.  Quotes inside a quoted field are doubled; line ends are line feeds, with or without a carriage return.
    """
    ship_package(spark)
    raw = spark.read.option("lineSep", "\n").text(path)
    lines = raw.select("value", _path_hash("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
    # a few numbers for each split, of which the driver keeps a list anyway
    found = lines.mapInArrow(_survey, "file long, start long, odd boolean, outside long, inside long, first string").collect()
    names = spark.createDataFrame([(f,) for f in raw.inputFiles()], "name string").select(_path_hash("name"), "name")
    order = {file: name for file, name in names.collect()}
    headings = {order[s.file]: s.first for s in found if s.start == 0}
    if not headings:
        raise ValueError(f"{path} has no heading")
    heading = headings[min(headings)]
    if other := [name for name, text in headings.items() if text != heading]:
        raise ValueError(f"{min(other)} has another heading than {min(headings)}")

    places: dict[Split, Place] = {}
    quoted, before = False, 0
    for i, s in enumerate(sorted(found, key=lambda s: (order[s.file], s.start))):
        if s.start == 0:
            quoted, before = False, before - 1  # the heading is no record
        places[s.file, s.start] = Place(i, quoted, before)
        before += s.inside if quoted else s.outside
        quoted ^= s.odd
    texts = lines.mapInArrow(_put_together(places), "record_no long, piece int, record string")
    over = F.transform(F.sort_array(F.collect_list(F.struct("piece", "record"))), lambda x: x["record"])
    whole = texts.where("piece is null").select("record_no", "record")
    rest = texts.where("piece is not null").groupBy("record_no").agg(F.array_join(over, "\n").alias("record"))
    columns = next(csv.reader([heading.removeprefix("﻿").rstrip("\r")]))
    return columns, whole.unionByName(rest)
