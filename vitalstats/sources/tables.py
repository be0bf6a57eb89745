"""Declared schemas and readers for the raw tables.

Each table is stored as ``<folder>/<name>.parquet``.  Readers declare the
schema where the study depends on exact types, so a drifting upstream file
fails loudly instead of silently changing a join key's type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalstats.functions.columns import normalize_names
from vitalstats.sources.records import csv_records

LINE_LIST_SCHEMA = T.StructType([
    T.StructField("id_evento_caso", T.LongType()),
    T.StructField("sexo", T.StringType()),
    T.StructField("edad", T.IntegerType()),
    T.StructField("edad_anios_meses", T.StringType()),
    T.StructField("residencia_pais_nombre", T.StringType()),
    T.StructField("residencia_provincia_nombre", T.StringType()),
    T.StructField("residencia_departamento_nombre", T.StringType()),
    T.StructField("carga_provincia_nombre", T.StringType()),
    T.StructField("fecha_inicio_sintomas", T.StringType()),
    T.StructField("fecha_apertura", T.StringType()),
    T.StructField("sepi_apertura", T.IntegerType()),
    T.StructField("fecha_internacion", T.StringType()),
    T.StructField("cuidado_intensivo", T.StringType()),
    T.StructField("fecha_cui_intensivo", T.StringType()),
    T.StructField("fallecido", T.StringType()),
    T.StructField("fecha_fallecimiento", T.StringType()),
    T.StructField("asistencia_respiratoria_mecanica", T.StringType()),
    T.StructField("carga_provincia_id", T.IntegerType()),
    T.StructField("origen_financiamiento", T.StringType()),
    T.StructField("clasificacion", T.StringType()),
    T.StructField("clasificacion_resumen", T.StringType()),
    T.StructField("residencia_provincia_id", T.IntegerType()),
    T.StructField("fecha_diagnostico", T.StringType()),
    T.StructField("residencia_departamento_id", T.IntegerType()),
    T.StructField("ultima_actualizacion", T.TimestampNTZType()),
])
LINE_LIST_COLUMNS = [f.name for f in LINE_LIST_SCHEMA.fields]

MONTHLY_DEATHS_SCHEMA = T.StructType([
    T.StructField("region", T.StringType()),
    T.StructField("jurisdiccion", T.StringType()),
    T.StructField("anio_def", T.IntegerType()),
    T.StructField("mes_def", T.IntegerType()),
    T.StructField("sexo_nombre", T.StringType()),
    T.StructField("grupo_etario", T.StringType()),
    T.StructField("grupo_causa_defuncion_CIE10", T.StringType()),
    T.StructField("cod_causa_muerte_CIE10", T.StringType()),
    T.StructField("cantidad", T.LongType()),
])

ANNUAL_REGISTER_SCHEMA = T.StructType([
    T.StructField("anio", T.IntegerType()),
    T.StructField("jurisdiccion_de_residencia_id", T.IntegerType()),
    T.StructField("jurisdicion_residencia_nombre", T.StringType()),
    T.StructField("cie10_causa_id", T.StringType()),
    T.StructField("cie10_clasificacion", T.StringType()),
    T.StructField("sexo_id", T.IntegerType()),
    T.StructField("sexo", T.StringType()),
    T.StructField("grupo_edad", T.StringType()),
    T.StructField("cantidad", T.LongType()),
])

PROVINCES_SCHEMA = T.StructType([
    T.StructField("prov_id", T.IntegerType()),
    T.StructField("prov_nombre", T.StringType()),
])

CELLS_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("sheet_index", T.IntegerType()),
    T.StructField("sheet", T.StringType()),
    T.StructField("row", T.IntegerType()),
    T.StructField("col", T.IntegerType()),
    T.StructField("value", T.StringType()),
])


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def stream_path(folder: str, name: str) -> str:
    """Path pattern to read table ``name`` as a file stream, whether it is stored
    as one file or as a folder of them."""
    return f"{folder.rstrip('/')}/{{{name}}}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             null_value: str = "NA", multi_line: bool = False) -> DataFrame:
    """Delimited text with a header row, as open-data portals publish the
    line list and registers.  With ``schema`` every column is read as text
    and then matched to the schema by header name and cast, so files whose
    columns come in another order still line up; without it types are
    inferred from the data (one extra pass).  ``null_value`` and empty
    fields read as null.  Set ``multi_line`` if values hold line breaks; a file
    is then read by one task."""
    reader = spark.read.options(header=True, escape='"', nullValue=null_value, multiLine=multi_line)
    if schema is None:
        return reader.option("inferSchema", "true").csv(path)
    return conform(reader.csv(path), schema)


# How well-formed files write values: quotes in a value are doubled, null is an empty field
# and empty text a quoted one.  NUL never occurs in text, so no other value reads as null.
STRICT_CSV = {"header": "true", "escape": '"', "nullValue": "\u0000", "multiLine": "true", "ignoreLeadingWhiteSpace": "false",
              "ignoreTrailingWhiteSpace": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}


# Larger CSV files are read by several tasks.
WHOLE_FILE = 128 << 20


def read_csv_records(spark: SparkSession, path: str, schema: T.StructType, rejected: str, **options) -> DataFrame:
    """Delimited text under a header, with each record that does not fit ``schema`` kept
    as its own text.

    A record is rejected if it has more or fewer fields than the schema, or a value that is not
    of its column's type.  Then ``rejected`` holds its text and all other columns are null;
    for good records ``rejected`` is null.  Fields are matched by position.  Values may hold line
    breaks; files of more than ``WHOLE_FILE`` bytes are still read by several tasks, unless
    ``options`` of Spark's reader are given.  Store the whole result before you query it, as Spark
    checks only the values of columns that it reads."""
    whole = T.StructType([*schema.fields, T.StructField(rejected, T.StringType())])
    # Fields must be counted even if a later step asks for a few columns only.
    strict = {**STRICT_CSV, **options, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": rejected, "columnPruning": "false"}
    rows = spark.read.schema(whole).options(**strict).csv(path)
    if not options:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in whole.fields)
        large = csv_records(spark, path, WHOLE_FILE).select("crlf", F.from_csv("value", columns, {**strict, "lineSep": "\n"}).alias("record"))

        def as_in_small_files(name: str) -> Column:
            """Spark reads CR LF in a value as LF if the file's lines end so."""
            value = F.col(f"record.{name}")
            text = whole[name].dataType == T.StringType() and name != rejected
            return (F.when(F.col("crlf"), F.replace(value, F.lit("\r\n"), F.lit("\n"))).otherwise(value) if text else value).alias(name)

        rows = rows.filter(F.col("_metadata.file_size") <= WHOLE_FILE).unionByName(large.select(*map(as_in_small_files, whole.names)))
    return rows.select(*[F.when(F.col(rejected).isNull(), F.col(f.name)).alias(f.name) for f in schema.fields], rejected)


def covid_cases(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "covid_cases", LINE_LIST_SCHEMA)


def case_updates(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "case_updates", LINE_LIST_SCHEMA)


def monthly_deaths(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "monthly_deaths", MONTHLY_DEATHS_SCHEMA)


def provinces(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "provinces", PROVINCES_SCHEMA)


def workbook_cells(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "workbook_cells", CELLS_SCHEMA)


def report_cells(spark: SparkSession, folder: str) -> DataFrame:
    """All spreadsheet cells, with the later years of the population projections."""
    return workbook_cells(spark, folder).unionByName(read_table(spark, folder, "projection_cells", CELLS_SCHEMA))


def with_normalized_names(df: DataFrame) -> DataFrame:
    """Rename every column to its normalised snake-case form."""
    return df.toDF(*normalize_names(df.columns))


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns by name, casting each; absent columns are null."""
    present = set(df.columns)
    return df.select([
        (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])


def annual_register(spark: SparkSession, folder: str, names=("annual_deaths", "annual_deaths_2023")) -> DataFrame:
    """All annual death files appended by normalised column name."""
    frames = [with_normalized_names(spark.read.parquet(table_path(folder, n))) for n in names]
    out = frames[0]
    for other in frames[1:]:
        out = out.unionByName(other, allowMissingColumns=True)
    return conform(out, ANNUAL_REGISTER_SCHEMA)
