"""Whole CSV records from files that several tasks read at once.

A quoted field may hold line breaks, so a line is not always a record, and a
task that starts in the middle of a file can't tell by itself whether it starts
inside quotes.  The quotes of all splits are therefore counted first.  Each task then
puts its own lines together; only the records that cross a border between two
splits, at most one for each border, meet in a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BOM = "﻿"
#: A quoted stretch of a record, which may stay open at its end.
QUOTED = r'"[^"]*+"?'


def field_count(record: Column) -> Column:
    """The number of a record's fields: the commas outside quotes, and one."""
    commas = F.regexp_replace(F.regexp_replace(record, QUOTED, ""), "[^,]", "")
    return F.length(commas) + 1


def csv_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """``file``, ``block`` (where the split begins), ``odd`` (an odd number of quotes) and ``line``."""
    return spark.read.option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        (F.length(F.regexp_replace("value", '[^"]', "")) % 2 == 1).alias("odd"), F.col("value").alias("line"),
    )


def splits_inside_quotes(lines: DataFrame) -> DataFrame:
    """``file`` and ``block`` of every split that begins inside a quoted field.  There is at most one row for each split."""
    quotes = lines.groupBy("file", "block").agg(F.count_if("odd").alias("odd"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    return quotes.withColumn("before", F.sum("odd").over(earlier)).where("before % 2 = 1").select("file", "block", F.lit(True).alias("inside"))


def csv_records(spark: SparkSession, paths: list[str]) -> DataFrame:
    """``file`` and ``record`` of every record after the header of each file, in no order.

    A line break inside quotes stays in its record; one before the next record, with or without a
    carriage return, does not.  An empty line is a record with one empty field.
    """
    lines = csv_lines(spark, paths)
    marked = lines.join(F.broadcast(splits_inside_quotes(lines)), ["file", "block"], "left").select(
        "file", "block", F.coalesce("inside", F.lit(False)).alias("inside"), "odd", "line")

    def assemble(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Records, and the parts of records that other splits hold: ``part`` is 0 for a first one, 1 for later ones."""
        now, open_lines, inside, begun, header = None, [], False, False, False

        def close(ended: bool) -> tuple | None:
            """The record that the open lines make, as far as this split has it."""
            nonlocal header
            if not open_lines:
                return None
            text, is_header = "\n".join(open_lines), header
            open_lines.clear()
            header = False
            return None if is_header and ended else (*now, None if ended and begun else int(not begun), text)

        for batch in batches:
            out = []
            for key, part in batch.groupby(["file", "block"], sort=False):
                if key != now:
                    out.append(close(False))
                    now, inside, header = key, bool(part["inside"].iat[0]), key[1] == 0
                    begun = not inside
                text, odd = part["line"].to_numpy(), part["odd"].to_numpy()
                if not (inside or header or odd.any()):
                    begun = True
                    yield part[["file", "block"]].assign(part=None, record=text)
                    continue
                after = np.logical_xor.accumulate(np.append(inside, odd))
                ends, at = np.flatnonzero(~after[1:]), 0
                for end in ends.tolist():
                    open_lines.extend(text[at : end + 1])
                    out.append(close(True))
                    begun, at = True, end + 1
                open_lines.extend(text[at:])
                inside = bool(after[-1])
            yield pd.DataFrame([r for r in out if r], columns=["file", "block", "part", "record"])
        yield pd.DataFrame([r for r in [close(False)] if r], columns=["file", "block", "part", "record"])

    found = marked.mapInPandas(assemble, "file string, block long, part int, record string")
    order = Window.partitionBy("file").orderBy("block", F.desc("part"))
    pieces = found.where("part IS NOT NULL").withColumn("nth", F.count_if(F.col("part") == 0).over(order))
    joined = pieces.groupBy("file", "nth").agg(F.sort_array(F.collect_list(F.struct("block", "record"))).alias("pieces")).select(
        "file", F.array_join("pieces.record", "\n").alias("record"))
    return found.where("part IS NULL").select("file", "record").union(joined).withColumn("record", F.regexp_replace("record", "\r$", ""))


def width_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The commas of a split's records, one row for neighbours with equally many.

    ``first`` numbers the records that begin in the split, from 0.  A record that
    began before a batch of lines, or stays open at its end, comes in parts, each with
    ``records`` 0; a part that began in an earlier split has number -1.
    """
    now, inside, begun = None, False, 0
    for batch in batches:
        out = []
        for key, lines in batch.groupby(["file", "block"], sort=False):
            if key != now:
                now, inside, begun = key, bool(lines["inside"].iat[0]), 0
            within = np.logical_xor.accumulate(np.append(inside, lines["odd"].to_numpy(dtype=bool)))
            number = begun + np.cumsum(~within[:-1]) - 1
            own = np.flatnonzero(np.diff(number, prepend=number[0] - 1))
            commas = np.add.reduceat(np.where(within[:-1], lines["commas_inside"], lines["commas"]), own)
            part = np.zeros(len(own), dtype=bool)
            part[0], part[-1] = inside, within[-1] or (inside and len(own) == 1)
            runs = np.flatnonzero((np.diff(commas, prepend=-1) != 0) | part | np.append(False, part[:-1]))
            sizes = np.where(part[runs], 0, np.diff(runs, append=len(own)))
            out.append(pd.DataFrame({"file": key[0], "block": key[1], "first": number[own[runs]], "records": sizes, "commas": commas[runs]}))
            inside, begun = bool(within[-1]), int(number[-1]) + 1
        yield from out


def record_widths(lines: DataFrame) -> DataFrame:
    """``field_count`` of every record of each ``file``: the number of its first record (``line_number``, the header's is 0), and how many ``records`` from there have it.

    ``lines`` has ``file``, ``block`` and ``odd`` like ``csv_lines``, and each line's commas outside quotes:
    ``commas`` if it begins outside of them, ``commas_inside`` if it begins inside.
    """
    marked = lines.join(F.broadcast(splits_inside_quotes(lines)), ["file", "block"], "left").withColumn("inside", F.coalesce("inside", F.lit(False)))
    runs = marked.mapInPandas(width_runs, "file string, block long, first long, records long, commas long")
    begun = runs.groupBy("file", "block").agg(F.max(F.col("first") + F.greatest("records", F.lit(1))).alias("n"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = begun.select("file", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    placed = runs.join(F.broadcast(before), ["file", "block"]).withColumn("line_number", F.col("before") + F.col("first"))
    return placed.groupBy("file", "line_number").agg(
        F.greatest(F.max("records"), F.lit(1)).alias("records"), (F.sum("commas") + 1).cast("int").alias("field_count"))


def fields(record: Column, names: list[str]) -> Column:
    """A struct of a record's fields as text, an empty field as null."""
    schema = ", ".join(f"`{name.replace('`', '``')}` string" for name in names)
    return F.from_csv(record, schema, {"escape": '"', "nullValue": "", "mode": "FAILFAST"})
