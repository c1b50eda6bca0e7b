"""Texts for fill-in-the-middle training, assembled from pieces by a secondary sort.

A text is cut at two line ends into prefix, middle and suffix, and the middle moves to the end, each
part behind its mark: ``<P>``prefix``<S>``suffix``<M>``middle (form ``psm``) or
``<S>``suffix``<P>``prefix``<M>``middle (``spm``). Some texts stay ``plain``.

Documents travel as pieces of whole lines, keyed by document and place in the output. Pieces are
dealt out by document and sorted within partitions, so a task streams one document after the other
in the order of its output and holds one piece at a time, however long the text. Sorting the same
partitions again by place in the original restores the texts without another shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from wellspring.llm.batches import slices

#: Order of the parts in the output of each form.
FORMS = {"psm": "PSM", "spm": "SPM"}
#: Marks that open the prefix, suffix and middle of an output.
MARKS = {"P": b"<P>", "S": b"<S>", "M": b"<M>"}
PIECE_BYTES = 64 << 10
_WRITTEN_BYTES = 8 << 20


def _choice(doc_id: object, seed: int, lines: int, fim_percent: int, spm_percent: int) -> tuple[str, int, int]:
    """Form and the two cuts (in lines) of a document, drawn from a hash of seed and id."""
    drawn = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, kind, order = (int(drawn[i : i + 8], 16) for i in range(0, 32, 8))
    a, b = sorted((a % (lines + 1), b % (lines + 1)))
    return "plain" if kind % 100 >= fim_percent else "spm" if order % 100 < spm_percent else "psm", a, b


def _chunks(data: bytes, most: int) -> Iterator[bytes]:
    """Cut into chunks of whole lines, up to ``most`` bytes each; only a longer line is cut itself."""
    at = 0
    while at < len(data):
        end = at + most
        if end < len(data):
            end = data.rfind(b"\n", at, end) + 1 or end
        yield data[at:end]
        at = end


def _record_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows, whose last value is bytes, as record batches of some megabytes."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[-1]) + 100
        if size > _WRITTEN_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _over_rows(df: DataFrame, work: Callable[[Iterator[tuple]], Iterator[tuple]], schema: StructType, data: str) -> DataFrame:
    """Stream the rows of each partition through ``work``; ``data`` names the large column."""
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for part in slices(batches, data) for row in zip(*(c.to_pylist() for c in part.columns)))
        return _record_batches(work(rows), arrow)

    return df.mapInArrow(run, schema)


def cut_pieces(
    docs: DataFrame,
    id_column: str = "doc_id",
    seed: int = 7,
    fim_percent: int = 100,
    spm_percent: int = 50,
    piece_bytes: int = PIECE_BYTES,
) -> DataFrame:
    """The pieces of all outputs, in order within each partition.

    Columns: ``key`` and ``row`` (one document), the id, ``n`` (lines), ``form``, ``prefix_chars``
    and ``middle_chars`` (NULL if plain), ``place`` and ``piece`` (bytes in UTF-8). Of 100 documents
    about ``fim_percent`` are rearranged, of these ``spm_percent`` as ``spm``; both follow from
    ``seed`` and the id alone. A text that is NULL, empty or contains a mark stays plain. Every row is
    a document of its own, also if its id is NULL or repeats; rows that share an id are cut alike.
    """
    texts = docs.select(
        F.xxhash64(F.col(id_column), F.col("text")).alias("key"),
        F.monotonically_increasing_id().alias("row"),
        F.col(id_column),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
    )
    parts = ", n long, form string, prefix_chars long, middle_chars long, place int, piece binary"
    schema = StructType([*texts.schema.fields[:3], *StructType.fromDDL(parts[2:]).fields])

    def work(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, row, doc_id, data in rows:
            ends = np.flatnonzero(np.frombuffer(data, np.uint8) == 10) + 1
            n = len(ends) + (not data.endswith(b"\n") and data != b"")
            form, *cuts = _choice(doc_id, seed, n, fim_percent, spm_percent)
            if not data or any(mark in data for mark in MARKS.values()):
                form = "plain"
            if form == "plain":
                chars, chunks = (None, None), _chunks(data, piece_bytes)
            else:
                a, b = (0 if k == 0 else int(ends[k - 1]) if k <= len(ends) else len(data) for k in cuts)
                parts = {"P": data[:a], "M": data[a:b], "S": data[b:]}
                chars = len(parts["P"].decode()), len(parts["M"].decode())
                chunks = (chunk for part in FORMS[form] for chunk in _chunks(MARKS[part] + parts[part], piece_bytes))
            place = -1
            for place, chunk in enumerate(chunks):
                yield key, row, doc_id, n, form, *chars, place, chunk
            if place < 0:
                yield key, row, doc_id, n, form, *chars, 0, b""

    pieces = _over_rows(texts, work, schema, "text")
    return pieces.repartition("key").sortWithinPartitions("key", "row", "place")


def _parts(pieces: Iterator[bytes], form: str) -> Iterator[tuple[str, bytes]]:
    """Take an output apart again: (part, bytes) in the order of the output.

    A mark may lie across two pieces, so the last two bytes wait for the next piece.
    """
    part, ahead, held = "P", list(FORMS.get(form, "")), b""
    for piece in pieces:
        held += piece
        while ahead and (at := held.find(MARKS[ahead[0]])) >= 0:
            if at:
                yield part, held[:at]
            part, held = ahead.pop(0), held[at + 3 :]
        ready = len(held) - 2 if ahead else len(held)
        if ready > 0:
            yield part, held[:ready]
            held = held[ready:]
    if held:
        yield part, held


def output_texts(pieces: DataFrame) -> DataFrame:
    """One row per document with its output as ``text``, from the pieces of :func:`cut_pieces`."""
    schema = StructType([*pieces.schema.fields[2:7], StructField("text", StructType.fromDDL("t binary")[0].dataType)])

    def work(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, of_doc in groupby(rows, key=lambda r: r[:2]):
            first = next(of_doc)
            yield *first[2:7], b"".join([first[-1], *(r[-1] for r in of_doc)])

    return _over_rows(pieces, work, schema, "piece").withColumn("text", F.col("text").cast("string"))


def digests(pieces: DataFrame) -> DataFrame:
    """One row per document with the SHA-256 of its output and of the text restored from it.

    The restored text comes from the output and its form only: the marks found in it tell the parts,
    which a second sort within the partitions brings back into their first order.
    """
    fields = pieces.schema.fields
    restored = StructType([*fields[:7], *StructType.fromDDL("part int, place int, piece binary").fields])
    done = StructType([*fields[2:7], *StructType.fromDDL("restored_sha256 string, output_sha256 binary").fields])

    def take_apart(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, of_doc in groupby(rows, key=lambda r: r[:2]):
            first = next(of_doc)
            digest = hashlib.sha256(first[-1])

            def read() -> Iterator[bytes]:
                yield first[-1]
                for row in of_doc:
                    digest.update(row[-1])
                    yield row[-1]

            for place, (part, data) in enumerate(_parts(read(), first[4])):
                yield *first[:7], "PMS".index(part), place, data
            yield *first[:7], -1, 0, digest.hexdigest().encode()

    def restore(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, of_doc in groupby(rows, key=lambda r: r[:2]):
            first, digest = next(of_doc), hashlib.sha256()
            for row in of_doc:
                digest.update(row[-1])
            yield *first[2:7], digest.hexdigest(), first[-1]

    apart = _over_rows(pieces, take_apart, restored, "piece").sortWithinPartitions("key", "row", "part", "place")
    out = _over_rows(apart, restore, done, "piece")
    return out.select(*[f.name for f in fields[2:7]], F.col("output_sha256").cast("string").alias("output_sha256"), "restored_sha256")
