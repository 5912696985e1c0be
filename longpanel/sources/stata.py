"""Stata ``.dta`` files, read from their bytes.

A file is one row with its ``path`` and ``content``, from a table or from Spark's ``binaryFile``
source.  All observations of a file have the same length, so Spark cuts them into ranges, and each
range is decoded in a task of its own, for the chosen columns only.  Values come out as stored:
codes of labelled columns, and Stata's missing codes.  The column headers and value labels are
small tables beside them.

Releases 114, 115 and 117 to 119 are read, in both byte orders.  Long strings (``strL``) can be
skipped but not read.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from io import BytesIO

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from longpanel.sources.local import literal_frame

#: Bytes of observations that are decoded at a time.
RANGE_BYTES = 1 << 20

#: Tagged files tell where their parts lie within so many bytes.
MAP_BYTES = 2048

NUMPY_TYPES = {"byte": "i1", "int": "i2", "long": "i4", "float": "f4", "double": "f8"}
SPARK_TYPES = {"byte": "tinyint", "int": "smallint", "long": "int", "float": "float", "double": "double"}
LONG_TEXT = "strL"
LONG_TEXT_CODE = 32768


@dataclass
class StataHeader:
    """What a file says about its columns, and where its observations and labels lie."""

    release: int
    order: str
    observations: int
    data_offset: int
    labels_offset: int = 0
    names: tuple[str, ...] = ()
    types: tuple[str, ...] = ()
    formats: tuple[str, ...] = ()
    label_sets: tuple[str, ...] = ()
    labels: tuple[str, ...] = ()

    @property
    def record_length(self) -> int:
        return sum(map(_width, self.types))

    def dtype(self, columns: list[str]) -> np.dtype:
        """The place of ``columns`` within an observation."""
        ends = np.cumsum([0, *map(_width, self.types)]).tolist()
        at = [self.names.index(column) for column in columns]
        formats = [f"S{_width(t)}" if t.startswith("str") else self.order + NUMPY_TYPES[t] for t in (self.types[i] for i in at)]
        return np.dtype(
            {"names": columns, "formats": formats, "offsets": [ends[i] for i in at], "itemsize": self.record_length}
        )


def _width(kind: str) -> int:
    return 8 if kind == LONG_TEXT else int(kind[3:]) if kind.startswith("str") else np.dtype(NUMPY_TYPES[kind]).itemsize


def _kind(code: int, first: int, step: int) -> str:
    """The type of a column code; the five numeric types have codes in a row from ``first``."""
    number = (code - first) * step
    if code == LONG_TEXT_CODE:
        return LONG_TEXT
    return list(NUMPY_TYPES)[number] if 0 <= number < len(NUMPY_TYPES) else f"str{code}"


def _text(raw: bytes, release: int) -> str:
    return raw.split(b"\x00", 1)[0].decode("latin-1" if release < 118 else "utf-8", errors="replace")


def read_header(content: bytes) -> StataHeader:
    """Reads a header.  From the first bytes of a tagged file it reads only where its parts lie."""
    f = BytesIO(content)

    def number(form: str) -> int:
        return struct.unpack(order + form, f.read(struct.calcsize(order + form)))[0]

    def texts(length: int, times: int) -> tuple[str, ...]:
        return tuple(_text(f.read(length), release) for _ in range(times))

    if content[:1] in (b"\x72", b"\x73"):
        release, order = content[0], ">" if content[1] == 1 else "<"
        f.seek(4)
        columns, observations = number("H"), number("I")
        f.seek(109)
        types = tuple(_kind(code, 251, 1) for code in f.read(columns))
        names = texts(33, columns)
        f.seek(2 * (columns + 1), 1)
        formats, label_sets, labels = texts(49, columns), texts(33, columns), texts(81, columns)
        more = True
        while more:  # notes and other characteristics
            kind, length = number("B"), number("i")
            f.seek(length, 1)
            more = bool(kind or length)
        header = StataHeader(release, order, observations, f.tell(), 0, names, types, formats, label_sets, labels)
        header.labels_offset = header.data_offset + observations * header.record_length
        return header

    start = b"<stata_dta><header><release>"
    if not content.startswith(start) or content[len(start) : len(start) + 3] not in (b"117", b"118", b"119"):
        raise ValueError("not a Stata file of release 114, 115 or 117 to 119")
    release = int(content[len(start) : len(start) + 3])
    order = "<" if content[content.index(b"<byteorder>") + 11 :].startswith(b"LSF") else ">"
    f.seek(content.index(b"<K>") + 3)
    columns = number("I" if release == 119 else "H")
    f.seek(len(b"</K><N>"), 1)
    observations = number("I" if release == 117 else "Q")
    # The map follows the label and the time of writing, which tell their lengths.
    f.seek(len(b"</N><label>"), 1)
    f.seek(number("B" if release == 117 else "H") + len(b"</label><timestamp>"), 1)
    f.seek(number("B") + len(b"</timestamp></header><map>"), 1)
    parts = [number("Q") for _ in range(14)]
    header = StataHeader(release, order, observations, parts[9] + len(b"<data>"), parts[11] + len(b"<value_labels>"))
    if len(content) < parts[9]:
        return header
    name, form, label = (33, 49, 81) if release == 117 else (129, 57, 321)

    def part(index: int, tag: bytes) -> None:
        f.seek(parts[index] + len(tag))

    part(2, b"<variable_types>")
    header.types = tuple(_kind(number("H"), 65530, -1) for _ in range(columns))
    part(3, b"<varnames>")
    header.names = texts(name, columns)
    part(5, b"<formats>")
    header.formats = texts(form, columns)
    part(6, b"<value_label_names>")
    header.label_sets = texts(name, columns)
    part(7, b"<variable_labels>")
    header.labels = texts(label, columns)
    return header


def read_value_labels(content: bytes, header: StataHeader) -> list[tuple[str, int, str]]:
    """(label set, code, label) of every value label; ``content`` starts where the labels do."""
    out, at = [], 0
    tag, end = (len(b"<lbl>"), len(b"</lbl>")) if header.release > 115 else (0, 0)
    name = 129 if header.release > 117 else 33
    while len(content) > at + tag + 4 and (not tag or content.startswith(b"<lbl>", at)):
        at += tag
        length = struct.unpack_from(header.order + "i", content, at)[0]
        label_set = _text(content[at + 4 : at + 4 + name], header.release)
        table = at + 4 + name + 3
        count = struct.unpack_from(header.order + "i", content, table)[0]
        numbers = struct.unpack_from(f"{header.order}{2 * count}i", content, table + 8)
        texts = content[table + 8 + 8 * count : table + length]
        out += [(label_set, code, _text(texts[o:], header.release)) for o, code in zip(numbers, numbers[count:])]
        at = table + length + end
    return out


def _first_bytes() -> F.Column:
    """Enough of a file to tell where its parts lie: all of it in the releases without a map."""
    return F.when(F.substring("content", 1, 1) == F.lit(b"<"), F.substring("content", 1, MAP_BYTES)).otherwise(F.col("content"))


def describe(files: DataFrame) -> tuple[StataHeader, list[tuple[str, int, str]]]:
    """The header and the value labels that files with the same columns share, read from the
    first of them by path."""
    first = files.where(F.col("path") == F.lit(files.agg(F.min("path")).first()[0]))
    start = first.select(_first_bytes()).first()
    if start is None:
        raise ValueError("there is no Stata file to read")
    place = read_header(bytes(start[0]))
    parts = first.select(
        F.substring("content", 1, place.data_offset), F.expr(f"substring(content, {place.labels_offset + 1})")
    ).first()
    header = read_header(bytes(parts[0]))
    return header, read_value_labels(bytes(parts[1]), header)


def read_stata(files: DataFrame, header: StataHeader, columns: Iterable[str] | None = None,
               range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The observations of all ``files``, with the values of ``columns`` as stored.

    All files must have the columns of ``header``; one with observations of another length raises
    an error.
    """
    columns = list(header.names if columns is None else columns)
    if long := [c for c in columns if header.types[header.names.index(c)] == LONG_TEXT]:
        raise ValueError(f"long strings cannot be read: {long}")
    length = header.record_length
    rows = max(1, range_bytes // length)

    @F.pandas_udf("start long, observations long, labels long")
    def places(starts: pd.Series) -> pd.DataFrame:
        found = [read_header(bytes(start)) for start in starts]
        return pd.DataFrame([(h.data_offset, h.observations, h.labels_offset) for h in found], columns=["start", "observations", "labels"])

    place = files.select("path", "content", places(_first_bytes()).alias("at")).where("at.observations > 0")
    data = F.col("at.observations") * length
    fits = F.col("at.start") + data <= F.col("at.labels")
    place = place.withColumn("data", F.when(fits, data).otherwise(F.raise_error(F.concat(F.lit("other columns in "), "path"))))
    ranges = place.select("path", "content", "at", F.explode(F.expr(f"sequence(0L, data - 1, {rows * length}L)")).alias("from"))
    size = F.least(F.lit(rows * length), F.col("at.observations") * length - F.col("from"))
    pieces = ranges.select(
        "path", "from", F.substring("content", (F.col("at.start") + F.col("from") + 1).cast("int"), size.cast("int")).alias("piece")
    )
    dtype = header.dtype(columns)

    def decoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in batch.column(0):
                block = np.frombuffer(piece.as_buffer(), dtype)
                arrays = []
                for column in columns:
                    values = block[column]
                    if values.dtype.kind == "S":
                        arrays.append(pa.array([_text(v, header.release) for v in values.tolist()], pa.string()))
                    else:
                        arrays.append(pa.array(values.astype(values.dtype.newbyteorder("="))))
                yield pa.RecordBatch.from_arrays(arrays, names=columns)

    kinds = (header.types[header.names.index(c)] for c in columns)
    schema = ", ".join(f"`{c}` {SPARK_TYPES.get(kind, 'string')}" for c, kind in zip(columns, kinds))
    return pieces.repartition("path", "from").select("piece").mapInArrow(decoded, schema)


def stata_columns(spark: SparkSession, header: StataHeader, file: str) -> DataFrame:
    """The column headers as a table: position, name, type, format, label set and description."""
    columns = zip(header.names, header.types, header.formats, header.label_sets, header.labels)
    rows = [(file, i, n, t, form, labelled or None, text) for i, (n, t, form, labelled, text) in enumerate(columns, 1)]
    return literal_frame(
        spark, rows,
        "file string, position int, name string, stata_type string, display_format string, "
        "label_set string, description string",
    )


def stata_value_labels(spark: SparkSession, labels: list[tuple[str, int, str]], file: str) -> DataFrame:
    """Value labels as a table: label set, code and label."""
    return literal_frame(spark, [(file, *label) for label in labels], "file string, label_set string, code int, label string")
