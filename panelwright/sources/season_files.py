"""Yearly stat files (CSV) and play files (Parquet) addressed by a ``{year}`` path template.

Stat files repeat header names (a second ``Yds`` for sack yards). Spark would name such
columns by position, and a multi-file scan silently misaligns files whose columns are
ordered differently. So each year's header is read on its own, repeated names get
``.1``, ``.2`` suffixes, names are normalized, and the file is scanned with an explicit
all-string schema. Years are then unioned by column name; a column absent in one year is
null there. ``season`` comes from the file's year.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelwright.config import PLAYS
from panelwright.sources.tables import SeasonInputs

# Text that CSV readers conventionally treat as missing (the pandas default list).
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Stands for null while a CSV file is read, so that a quoted empty text stays a text.
NULL_TOKEN = "\ue000null"

# Orders play rows by where they stood in the yearly files.
FILE_POSITION = PLAYS.file_position_col

# Raw header spellings renamed before and after normalization.
RENAME_BEFORE = {"-9999": "pfr_id"}
RENAME_AFTER = {"player_additional": "pfr_id", "yds.1": "sack_yds_lost", "1d": "first_downs"}


def normalize_header(name: str) -> str:
    """Trim; space and '-' to '_'; '%' to '_pct'; '/' to '_per_'; lower case. Dots stay."""
    out = name.strip().replace(" ", "_").replace("-", "_")
    out = out.replace("%", "_pct").replace("/", "_per_")
    return out.lower()


def dedupe_headers(names: Iterable[str]) -> list[str]:
    """Give repeated names ``.1``, ``.2`` suffixes in order of appearance."""
    seen: dict[str, int] = {}
    taken = set(names)
    out = []
    for name in names:
        if name not in seen:
            seen[name] = 0
            out.append(name)
            continue
        k = seen[name] + 1
        while f"{name}.{k}" in taken:
            k += 1
        seen[name] = k
        taken.add(f"{name}.{k}")
        out.append(f"{name}.{k}")
    return out


def clean_header(raw: list[str],
                 before: Mapping[str, str] = RENAME_BEFORE,
                 after: Mapping[str, str] = RENAME_AFTER) -> list[str]:
    """Raw header cells to final column names."""
    names = [before.get(h.strip(), h) for h in dedupe_headers([h.strip() for h in raw])]
    return [after.get(n, n) for n in (normalize_header(n) for n in names)]


def _read_csv(spark: SparkSession, line_end: str = "\n"):
    """A CSV reader for whole records: quoted values keep their commas, quotes, line breaks and spaces."""
    return (spark.read.option("multiLine", True).option("quote", '"').option("escape", '"').option("lineSep", line_end)
                 .option("nullValue", NULL_TOKEN))


def _header_cells(spark: SparkSession, path: str) -> tuple[list[str], str]:
    """The cells of a file's header, and how its lines end."""
    first = _read_csv(spark).csv(path).head()
    if first is None:
        raise ValueError(f"empty stat file: {path}")
    cells = [cell or "" for cell in first]
    return [c.removesuffix("\r") for c in cells], "\r\n" if cells[-1].endswith("\r") else "\n"


def scan_season_csv(spark: SparkSession, path_template: str, years: Iterable[int],
                    header_col: str = "player", header_text: str = "Player") -> DataFrame:
    """One CSV per year, read as text, unioned by name, header lines dropped.

    A missing file raises. Missing-value tokens become null; every other value stays exactly as
    it is in the file. A record may span lines, so each file is read by one task.
    """
    frames = []
    for year in years:
        path = path_template.format(year=year)
        cells, line_end = _header_cells(spark, path)
        names = clean_header(cells)
        schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
        df = _read_csv(spark, line_end).schema(schema).option("header", True).option("enforceSchema", True).csv(path)
        df = df.select(
            F.lit(year).cast("int").alias("season"),
            *[F.when(~F.col(f"`{n}`").isin(list(MISSING_TOKENS)), F.col(f"`{n}`")).alias(n)
              for n in names],
        )
        frames.append(df)
    if not frames:
        raise ValueError("no years given")
    return union_seasons(frames).where(~F.col(header_col).eqNullSafe(header_text))


def union_seasons(frames: list[DataFrame]) -> DataFrame:
    """Union yearly tables by column name, keeping duplicates; a column missing in one
    year is null there."""
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def with_file_position(spark: SparkSession, path: str, year: int) -> DataFrame:
    """A year's Parquet file with each row's place in ``FILE_POSITION``: by year, then file name, then row.

    The number has 34 bits for the row and 18 for the file, and needs no sort. The names of a
    year's files are listed by a scan that reads no column.
    """
    df = spark.read.parquet(path)
    files = spark.createDataFrame(list(enumerate(sorted(r[0] for r in df.select("_metadata.file_path").distinct().collect()))), "__file int, __path string")
    place = F.lit(year).cast("long") * (1 << 52) + F.col("__file").cast("long") * (1 << 34) + F.col("_metadata.row_index")
    return (df.select("*", F.col("_metadata.file_path").alias("__of"), F.col("_metadata"))
              .join(F.broadcast(files), F.col("__of") == F.col("__path")).select(*[f"`{c}`" for c in df.columns], place.alias(FILE_POSITION)))


def scan_play_files(spark: SparkSession, path_template: str, years: Iterable[int],
                    flag_col: str = "qb_dropback", schema: str | None = None, keep_position: bool = False) -> DataFrame:
    """One Parquet file per year, keeping rows whose flag equals 1; ``season`` from the data.

    Years are aligned by column name. With ``schema``, the result has exactly its columns and
    types, whatever a year's file holds. Without it, all columns are kept, and one whose number
    type changes over the years becomes a double. A column that some years lack is null there.
    ``keep_position`` adds each row's place in the files (see ``with_file_position``). A missing file raises.
    """
    paths = [(y, path_template.format(year=y)) for y in years]
    frames = [with_file_position(spark, path, y) if keep_position else spark.read.parquet(path) for y, path in paths]
    if not frames:
        raise ValueError("no years given")
    if schema:
        wanted = T.StructType.fromDDL(schema)
        extra = [FILE_POSITION] * keep_position
        frames = [df.select(*[(F.col(f"`{f.name}`") if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in wanted], *extra)
                  for df in frames]
    types: dict[str, set[str]] = {}
    for df in frames:
        for name, kind in df.dtypes:
            types.setdefault(name, set()).add(kind)
    numbers = {"tinyint", "smallint", "int", "bigint", "float", "double"}
    mixed = [c for c, kinds in types.items()
             if len(kinds) > 1 and all(k in numbers or k.startswith("decimal") for k in kinds)]
    frames = [df.withColumns({c: F.col(c).cast("double") for c in mixed if c in df.columns}) for df in frames]
    return union_seasons(frames).where(F.col(flag_col) == 1)


def read_panel_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Reload a table written by :func:`write_csv`, with the types of ``schema`` or inferred ones."""
    reader = _read_csv(spark).option("header", True)
    return (reader.schema(schema) if schema else reader.option("inferSchema", True)).csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a CSV dataset (a folder of part files) with a header row; ``path`` must not exist yet.

    Nulls are left empty and empty texts are quoted, so :func:`read_panel_csv` tells them apart.
    """
    (df.write.mode("errorifexists").option("header", True).option("escape", '"').option("lineSep", "\n")
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def yearly_inputs(spark: SparkSession, passing: str, advanced: str, rushing: str, plays: str,
                  years: Iterable[int]) -> SeasonInputs:
    """The four panel inputs from ``{year}`` path templates: three stat CSVs and the play files."""
    years = list(years)
    return SeasonInputs(
        scan_season_csv(spark, passing, years),
        scan_season_csv(spark, advanced, years),
        scan_season_csv(spark, rushing, years),
        scan_play_files(spark, plays, years, keep_position=True),
    )
