"""CSV and text: raw headed feeds, and headerless series files."""

from __future__ import annotations

import csv
from collections import defaultdict
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.sources.sinks import NTZ_FORMAT

# Nothing between two separators is null, and a pair of quotes is an empty text.  Spark's
# reader makes both null unless empty texts get a value of their own, which is taken out again.
EMPTY = "\ue000empty\ue000"
EXACT = {"header": True, "quote": '"', "escape": '"', "nullValue": "",
         "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def first_line(spark: SparkSession, path: str) -> str:
    """The first line of a text file in any store that Spark can reach; empty for an empty file."""
    java = spark._jvm.java.io
    file = spark._jvm.org.apache.hadoop.fs.Path(path)
    stream = file.getFileSystem(spark._jsc.hadoopConfiguration()).open(file)
    try:
        return java.BufferedReader(java.InputStreamReader(stream, "UTF-8")).readLine() or ""
    finally:
        stream.close()


def header_key(name: str) -> str:
    return name.strip("\ufeff \t").lower()


def scan_csv(spark: SparkSession, path: str | Sequence[str], types: Mapping[str, str],
             headers: Mapping[str, str] | None = None, multi_line: bool = True) -> DataFrame:
    """All headed CSV files under ``path`` (files, folders or patterns) as one typed table.

    Columns are found by header in each file, so files may order them
    differently or lack some, which are then null.  ``headers`` maps a column
    to the header its source uses; case doesn't matter.  A value that does not
    fit its type becomes null.  Null, empty text, line breaks, quotes and
    surrounding spaces are kept as ``write_csv`` writes them.

    A file is read by one task, as a line break may be part of a text.  With
    ``multi_line=False`` Spark splits large files, and line breaks end rows.
    """
    jvm = spark._jvm  # the list of files has special characters escaped
    files = [jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(f)).toString() for f in spark.read.text(path).inputFiles()]
    with ThreadPoolExecutor(16) as pool:
        lines = list(pool.map(lambda f: first_line(spark, f), files))
    alike = defaultdict(list)
    for file, line in zip(files, lines, strict=True):
        alike[line].append(file)
    tables = []
    for line, group in alike.items():
        if not line:
            continue
        found = [header_key(name) for name in next(csv.reader([line]))]
        # Positions name the columns, so headers that repeat or hold dots do no harm.
        schema = ", ".join(f"c{k} string" for k in range(len(found)))
        rows = (spark.read.schema(schema).options(**EXACT).option("emptyValue", EMPTY)
                .option("multiLine", multi_line).csv(group))
        columns = []
        for column, kind in types.items():
            key = header_key((headers or {}).get(column, column))
            value = F.col(f"c{found.index(key)}") if key in found else F.lit(None).cast("string")
            columns.append(F.when(value == EMPTY, "").otherwise(value).try_cast(kind).alias(column))
        tables.append(rows.select(*columns))
    if not tables:
        return spark.createDataFrame([], ", ".join(f"`{c}` {t}" for c, t in types.items()))
    whole = tables[0]
    for table in tables[1:]:
        whole = whole.unionByName(table)
    return whole


def write_csv(df: DataFrame, path: str, headers: Mapping[str, str] | None = None,
              partition: str | None = None, rows_per_file: int = 2_000_000) -> None:
    """Headed CSV that ``scan_csv`` reads back unchanged.

    ``headers`` renames columns for the file.  With ``partition`` each value of
    that column has a folder of its own, and the column is not in the files.
    No file has more than ``rows_per_file`` rows, as each is read by one task.
    """
    named = df.withColumnsRenamed({c: h for c, h in (headers or {}).items() if c in df.columns})
    writer = (named.write.mode("errorifexists").options(**EXACT).option("emptyValue", '""')
              .option("maxRecordsPerFile", rows_per_file).option("timestampNTZFormat", NTZ_FORMAT))
    (writer.partitionBy(partition) if partition else writer).csv(path)


def scan_series_csv(spark: SparkSession, path: str, names: Sequence[str],
                    types: Sequence[str]) -> DataFrame:
    """Headerless series file with comma separators.

    Leading and trailing white space around values is ignored, so
    ``date, value`` and ``date,value`` lines, with LF or CRLF endings, read
    the same.  Without this a numeric column after ``", "`` reads as NULL.
    """
    schema = ", ".join(f"`{n}` {t}" for n, t in zip(names, types))
    return (spark.read.schema(schema)
            .option("header", False)
            .option("ignoreLeadingWhiteSpace", True)
            .option("ignoreTrailingWhiteSpace", True)
            .option("mode", "PERMISSIVE")
            .csv(path))


def scan_series_text(spark: SparkSession, path: str, names: Sequence[str],
                     types: Sequence[str], sep: str = ", ") -> DataFrame:
    """Headerless series with a multi-character separator (e.g. ``yyyy-M: n``)."""
    schema = ", ".join(f"`{n}` {t}" for n, t in zip(names, types))
    return (spark.read.schema(schema).option("sep", sep)
            .option("ignoreLeadingWhiteSpace", True)
            .option("ignoreTrailingWhiteSpace", True)
            .csv(path))
