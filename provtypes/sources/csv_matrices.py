"""Import of exported CSV feature matrices.

Each input row holds one whole CSV file: a header ``graph_file,label,<feature
keys>`` and one line per graph.  Feature keys contain commas and quotes, so
fields follow RFC 4180 quoting (double-quoted fields, ``""`` for one quote); a
quoted field may hold line ends.

The file is split and its fields are tokenised inside its own row with native
expressions, so the long form needs no shuffle and no Python.  :func:`write_tables`
turns the files into typed tables, with one write for all files that share a
header.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from provtypes.functions.provn import let
from provtypes.operators.lineage import materialise

# one CSV field followed by its separator: a quoted field (with "" escapes)
# or a run of characters without comma or quote
# (possessive, so that a field of any length takes constant stack)
_FIELD = r'("[^"]*+(?:""[^"]*+)*+"|[^,"]*+),'

# a line, up to a line end outside quotes
_LINE = r'([^\n"]*+(?:(?:"[^"]*+"|")[^\n"]*+)*+)(?:\n|\z)'

# columns that keep text; every other column is a count
TEXT_COLUMNS = ("graph_file", "label")


def _fields(line: Column) -> Column:
    """Raw fields of one CSV line, quotes still on."""
    return F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD), 1)


def _unquote(field: Column) -> Column:
    inner = F.regexp_replace(F.substring(field, 2, F.length(field) - 2), '""', '"')
    return F.when(field.startswith('"') & field.endswith('"') & (F.length(field) >= 2), inner).otherwise(field)


def csv_rows(files: DataFrame) -> DataFrame:
    """The data lines of every file: ``folder, file_name, header, row_no, cells``.

    ``row_no`` numbers the non-blank data lines from 1; ``header`` and ``cells`` are
    unquoted.  Blank lines give no rows; a line end may carry a carriage return."""
    def parsed(lines: Column) -> Column:
        filled = F.filter(F.transform(lines, lambda l: F.regexp_replace(l, "\r\\z", "")), lambda l: F.trim(l) != "")
        return F.transform(filled, lambda l: F.transform(_fields(l), lambda f: _unquote(f)))

    lines = files.select("folder", "file_name", let(F.regexp_extract_all("body", F.lit(_LINE), 1), parsed).alias("lines"))
    return lines.select("folder", "file_name", F.get("lines", F.lit(0)).alias("header"), F.posexplode_outer("lines").alias("row_no", "cells")).where("row_no > 0")


def csv_cells(files: DataFrame) -> DataFrame:
    """Long form of every file: ``(folder, file_name, row_no, column, value)``.

    ``column`` is the unquoted header name and ``value`` the unquoted cell text,
    null when empty or where the line ends early.  Cells beyond the header's width
    belong to no column, see :func:`surplus_cells`."""
    cells = csv_rows(files).select(
        "folder", "file_name", "row_no", F.posexplode("header").alias("place", "column"), "cells"
    )
    value = F.get("cells", F.col("place"))
    return cells.select("folder", "file_name", "row_no", "column", F.when(value != "", value).alias("value"))


def surplus_cells(files: DataFrame) -> DataFrame:
    """Cells beyond the width of their file's header: ``folder, file_name,
    row_no, place`` (column number from 1)``, value``."""
    rows = csv_rows(files).where(F.size("cells") > F.size("header"))
    return rows.select("folder", "file_name", "row_no", F.size("header").alias("width"), F.posexplode("cells").alias("place", "value")).where(
        "place >= width"
    ).select("folder", "file_name", "row_no", (F.col("place") + 1).alias("place"), "value")


#: Headers whose tables are written at the same time.
PARALLEL = 4

TABLE = ["folder", "table_name"]


def _columns(header: list[str]) -> list[str]:
    """Column names of a header.  Tables ignore case, so a name that was there
    before gets its place as a suffix."""
    taken, names = set(TABLE), []
    for i, name in enumerate(header):
        names.append(f"{name}#{i + 1}" if name.lower() in taken else name)
        taken.add(name.lower())
    return names


def _quoted(name: str) -> str:
    return name.replace("`", "``")


def write_tables(files: DataFrame, out_dir: str) -> None:
    """Write every file as a typed table, named like the file without ``.csv``.

    ``graph_file`` and ``label`` stay strings, every other column is a count
    (null where the cell was empty).  Tables of files that share a header are
    written together, as ``<out_dir>/<n>/folder=<folder>/table_name=<name>``;
    ``<out_dir>/headers`` lists the column names for each ``n``.  Only distinct
    headers are brought to the driver."""
    rows = materialise(csv_rows(files).withColumn("header_id", F.xxhash64("header")), "csv-rows")
    headers = sorted(rows.groupBy("header_id").agg(F.any_value("header").alias("header")).collect())
    name = F.regexp_replace("file_name", r"\.csv\z", "").alias("table_name")

    def write(n: int) -> None:
        cell = lambda i: F.nullif(F.get("cells", F.lit(i)), F.lit(""))
        header = headers[n].header
        typed = [cell(i).cast("string" if c in TEXT_COLUMNS else "long").alias(_quoted(own)) for i, (c, own) in enumerate(zip(header, _columns(header)))]
        own = rows.where(F.col("header_id") == headers[n].header_id)
        own.select("folder", name, *typed).write.partitionBy(*TABLE).orc(f"{out_dir}/{n}")

    with ThreadPoolExecutor(PARALLEL) as pool:
        list(pool.map(write, range(len(headers))))
    listed = [(n, h.header) for n, h in enumerate(headers)]
    files.sparkSession.createDataFrame(listed, "n int, header array<string>").write.parquet(f"{out_dir}/headers")


def read_tables(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rows of all tables of :func:`write_tables`: ``folder, table_name,
    graph_file, label`` and the map ``features`` of all other columns."""
    found = spark.createDataFrame([], "folder string, table_name string, graph_file string, label string, features map<string, bigint>")
    for n, header in spark.read.parquet(f"{out_dir}/headers").collect():
        names = _columns(header)
        schema = StructType()
        for column, own in zip(header, names):
            schema = schema.add(own, StringType() if column in TEXT_COLUMNS else LongType())
        for column in TABLE:
            schema = schema.add(column, StringType())
        table = spark.read.schema(schema).orc(f"{out_dir}/{n}")
        place = {column: names[i] for i, column in reversed(list(enumerate(header)))}
        text = [(F.col(f"`{_quoted(place[c])}`") if c in place else F.lit(None).cast("string")).alias(c) for c in TEXT_COLUMNS]
        counts = [c for c in place if c not in TEXT_COLUMNS]
        features = F.map_from_arrays(F.array(*map(F.lit, counts)), F.array(*(F.col(f"`{_quoted(place[c])}`") for c in counts)))
        if not counts:
            features = F.create_map().cast("map<string, bigint>")
        found = found.union(table.select(*TABLE, *text, features.alias("features")))
    return found
