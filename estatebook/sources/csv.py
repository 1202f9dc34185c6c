"""Headered CSV exports: reading a folder as named tables, strict line checks,
and writing outputs that read back without loss.

Files are UTF-8 with a header line, fields quoted with double quotes (doubled
inside), and an empty field meaning null.  Other text such as ``NA`` is kept.
Columns are read as text under their declared names and then cast to the
declared types, so integers exported as ``7.0`` still load; a value that does
not fit its type raises rather than turning into null.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, LongType, StringType, StructField, StructType

from estatebook.schemas import CONTRACTS, TableContract
from estatebook.sources.csv_records import BOM, QUOTED, csv_records, field_count, fields, record_widths


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def list_csv_files(spark: SparkSession, folder: str) -> list[tuple[str, str, int]]:
    """(stem, path, size) of every ``*.csv`` entry directly inside ``folder``.

    An entry may be a single file or a folder of part files written by Spark.
    """
    p, fs = _fs(spark, folder)
    if not fs.exists(p):
        raise FileNotFoundError(f"CSV folder not found: {folder}")
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.endswith(".csv"):
            size = int(status.getLen()) if status.isFile() else int(fs.getContentSummary(status.getPath()).getLength())
            out.append((name[: -len(".csv")], status.getPath().toString(), size))
    return sorted(out)


def _first_data_file(spark: SparkSession, path: str):
    p, fs = _fs(spark, path)
    if fs.getFileStatus(p).isFile():
        return p, fs
    parts = sorted(
        (s.getPath() for s in fs.listStatus(p) if s.isFile() and not s.getPath().getName().startswith(("_", "."))),
        key=lambda x: x.getName(),
    )
    return (parts[0] if parts else None), fs


def read_header(spark: SparkSession, path: str) -> list[str] | None:
    """Field names of the first line, byte-order mark removed; None for an empty file."""
    p, fs = _first_data_file(spark, path)
    if p is None:
        return None
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        line = reader.readLine()
    finally:
        stream.close()
    if line is None or line.lstrip(BOM) == "":
        return None
    line = line.lstrip(BOM)
    return [f[1:-1].replace('""', '"') if len(f) >= 2 and f[0] == f[-1] == '"' else f for f in line.split(",")]


def cast_to_contract(raw: DataFrame, contract: TableContract) -> DataFrame:
    """Cast text columns to the declared types; integers go through a decimal."""
    cols = []
    for name, dtype in contract.columns:
        c = F.col(name)
        if isinstance(dtype, (IntegerType, LongType)):
            cols.append(c.cast("decimal(38,6)").cast(dtype).alias(name))
        elif isinstance(dtype, StringType):
            cols.append(c.alias(name))
        else:
            cols.append(c.cast(dtype).alias(name))
    return raw.select(*cols)


def read_csv_table(spark: SparkSession, path: str, contract: TableContract) -> DataFrame:
    """One CSV export with its declared schema (never inferred).

    Large files are read by several tasks, also where quoted fields hold line
    breaks.  A record that is too short or too long fails the read, whichever
    columns a query uses.
    """
    return cast_to_contract(read_text_table(spark, path, contract.column_names), contract)


def read_text_table(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """One CSV export as text, with its columns named in order; a malformed record fails the read."""
    width = field_count(F.col("record"))
    wrong = F.raise_error(F.concat(F.lit("record with "), width, F.lit(f" fields instead of {len(columns)} in "), "file"))
    whole = csv_records(spark, [path]).where(F.when(width == len(columns), True).otherwise(wrong.cast("boolean")))
    return whole.select(fields(F.col("record"), columns).alias("r")).select("r.*")


def csv_catalog_scan(
    spark: SparkSession,
    folder: str,
    contracts: Mapping[str, TableContract] = CONTRACTS,
) -> dict[str, DataFrame]:
    """Every ``*.csv`` of ``folder`` (not subfolders) as the table named by its stem.

    A folder without CSV files is an error, as is a file whose header does not
    carry its contract's columns in order.  A table without a contract is read as
    text, with the columns of its header.
    """
    files = list_csv_files(spark, folder)
    if not files:
        raise FileNotFoundError(f"no CSV files in {folder}")
    tables: dict[str, DataFrame] = {}
    for stem, path, _ in files:
        contract, header = contracts.get(stem), read_header(spark, path)
        if contract is None:
            tables[stem] = read_text_table(spark, path, header) if header else spark.createDataFrame([], StructType())
            continue
        if header != contract.column_names:
            raise ValueError(f"{path}: header does not match the columns of {stem}")
        tables[stem] = read_csv_table(spark, path, contract)
    return tables


def catalog_summary(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, row_count, column_count) per table, one aggregate per table."""
    frames = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).alias("column_count")
        )
        for name, df in tables.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def bad_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every data line whose field count differs from its file's header.

    A quoted field may hold line breaks; its lines count as one, with one number.
    No text is sorted or moved: each task counts the fields of its own lines, and
    only the counts of neighbouring records that differ leave it.  An empty file, or one whose
    first line is not its table's header, gives one row with line 0 and field
    count 0.  A ``<table>.csv`` folder of part files reports each part as
    ``<table>.csv/<part>``.
    """
    files = list_csv_files(spark, folder)
    schema = "file_name string, line_number bigint, field_count int, expected_count int"
    problems = []
    for stem, path, size in files:
        header = read_header(spark, path) if size > 0 else None
        contract = CONTRACTS.get(stem)
        if header is None or (contract is not None and header[:1] != contract.column_names[:1]):
            problems.append((f"{stem}.csv", 0, 0, 0 if header is None else len(header)))
    missing = spark.createDataFrame(problems, schema)
    skipped = {p[0] for p in problems}
    entries = [(f"{stem}.csv", path.rstrip("/")) for stem, path, size in files
               if size > 0 and f"{stem}.csv" not in skipped]
    if not entries:
        return missing
    label = F.lit(None).cast("string")
    for name, path in entries:
        label = (
            F.when(F.col("file_path") == path, F.lit(name))
            .when(F.col("file_path").startswith(path + "/"),
                  F.concat(F.lit(name + "/"), F.substring_index(F.col("file_path"), "/", -1)))
            .otherwise(label)
        )
    value = F.col("value")
    quotes = _occurrences(value, '"')
    commas = lambda text: _occurrences(F.regexp_replace(text, QUOTED, ""), ",")
    lines = spark.read.text([p for _, p in entries]).select(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("block"), (quotes % 2 == 1).alias("odd"),
        F.when(quotes == 0, _occurrences(value, ",")).otherwise(commas(value)).alias("commas"),
        F.when(quotes == 0, 0).otherwise(commas(F.concat(F.lit('"'), value))).alias("commas_inside"),
    ).select(label.alias("file"), "block", "odd", "commas", "commas_inside")
    counted = record_widths(lines)
    headers = counted.where("line_number = 0").select("file", F.col("field_count").alias("expected_count"))
    bad = counted.join(F.broadcast(headers), "file").where("field_count != expected_count")
    return bad.select(
        F.col("file").alias("file_name"), F.explode(F.expr("sequence(line_number, line_number + records - 1)")).alias("line_number"),
        "field_count", "expected_count"
    ).unionByName(missing)


def _occurrences(text: Column, char: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(char), F.lit("")))


def write_csv(df: DataFrame, path: str, header_names: Mapping[str, str] | None = None) -> None:
    """Write ``df`` as headered CSV that reads back unchanged.

    Text keeps surrounding spaces, quotes are doubled, and fields with commas,
    quotes or line breaks are quoted.  Null is written as an empty field.
    The target folder must not exist yet.
    """
    out = df if not header_names else df.select(*[F.col(c).alias(header_names.get(c, c)) for c in df.columns])
    (
        out.write.mode("errorifexists")
        .option("header", True)
        .option("escape", '"')
        .option("quote", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .option("emptyValue", '""')
        .csv(path)
    )


def report_schema(df: DataFrame) -> StructType:
    """The schema a saved report is reloaded with (its own column names and types)."""
    return StructType([StructField(f.name, f.dataType, True) for f in df.schema.fields])


def read_report(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Reload a saved report with its declared schema; a missing folder is an error."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        raise FileNotFoundError(f"saved report not found: {path}")
    text_schema = StructType([StructField(f.name, StringType(), True) for f in schema.fields])
    raw = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("nullValue", "")
        .option("mode", "FAILFAST")
        .schema(text_schema)
        .csv(path)
    )
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (IntegerType, LongType)):
            cols.append(c.cast("decimal(38,6)").cast(f.dataType).alias(f.name))
        elif isinstance(f.dataType, (StringType,)):
            cols.append(c.alias(f.name))
        elif isinstance(f.dataType, DecimalType):
            cols.append(c.cast(f.dataType).alias(f.name))
        else:
            cols.append(c.cast(f.dataType).alias(f.name))
    return raw.select(*cols)
