"""Column names and the declared schema of every table that the jobs read or write."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

DATE = "dt_particao"
SNAPSHOT_KEY = ["indice", DATE]
HOLDING_KEY = [*SNAPSHOT_KEY, "codigo"]

# Maps the exchange's headers to normalized column names for the five fields of a composition file, in file order.
SOURCE_TO_NORMALIZED_NAMES = {
    "Código": "codigo",
    "Ação": "acao",
    "Tipo": "tipo",
    "Qtde. Teórica": "qtde_teorica",
    "Part. (%)": "part_percent",
}
NORMALIZED_TO_SOURCE_NAMES = {
    normalized: source for source, normalized in SOURCE_TO_NORMALIZED_NAMES.items()
}
HOLDING_FIELDS = list(NORMALIZED_TO_SOURCE_NAMES)


def quote_name(name: str) -> str:
    """Quote a single identifier with backticks so it can contain dots, spaces and accents."""
    return "`" + name.replace("`", "``") + "`"


def quote_string_literal(text: str) -> str:
    """Escape and quote text as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


BINARY_FILES = _schema(
    path=StringType(),
    modificationTime=TimestampType(),
    length=LongType(),
    content=BinaryType(),
)

DOWNLOADS = _schema(
    path=StringType(),
    indice=StringType(),
    snapshot_date=DateType(),
    modified_at=TimestampType(),
    size_bytes=LongType(),
    content=BinaryType(),
)

SEEN_DOWNLOADS = _schema(
    path=StringType(),
    size_bytes=LongType(),
    modified_at=TimestampType(),
    listed_at=TimestampType(),
)

INGEST_AUDIT = _schema(
    path=StringType(),
    listed_before=BooleanType(),
    outcome=StringType(),
    stored_rows=LongType(),
    indice=StringType(),
    dt_particao=StringType(),
    size_bytes=LongType(),
    modified_at=TimestampType(),
)

RAW_HOLDINGS = _schema(
    upload_id=LongType(),
    object_key=StringType(),
    uploaded_at=TimestampType(),
    indice=StringType(),
    dt_particao=StringType(),
    codigo=StringType(),
    acao=StringType(),
    tipo=StringType(),
    qtde_teorica=StringType(),
    part_percent=DoubleType(),
)

# The raw zone stores the exchange's column names and each row's source download. The partition column must be
# last, because a stream started on an empty directory finds it in that position once files arrive.
RAW_ZONE = StructType(
    [
        *[
            StructField(
                NORMALIZED_TO_SOURCE_NAMES.get(field.name, field.name), field.dataType
            )
            for field in RAW_HOLDINGS
            if field.name != DATE
        ],
        StructField("download_path", StringType()),
        StructField("download_digest", LongType()),
        RAW_HOLDINGS[DATE],
    ]
)

REFINED_HOLDINGS = _schema(
    indice=StringType(),
    dt_particao=StringType(),
    codigo=StringType(),
    acao=StringType(),
    tipo=StringType(),
    qtde_teorica=LongType(),
    part_percent=DoubleType(),
    dias_desde_pregao=IntegerType(),
)

# Identifies the source of each refined row, so that a corrected file can replace exactly its own rows.
LINEAGE = _schema(upload_id=LongType(), object_key=StringType(), raw_file=StringType())

REFINED_ZONE = StructType(REFINED_HOLDINGS.fields + LINEAGE.fields)

CLASS_SUMMARY = _schema(tipo=StringType(), num_acoes=LongType())

NAME_COUNTS = _schema(
    dt_particao=StringType(), tipo=StringType(), acao=StringType(), row_count=LongType()
)

LEDGER = _schema(
    run_no=IntegerType(),
    dt_particao=StringType(),
    tipo=StringType(),
    rows_removed=LongType(),
    rows_added=LongType(),
    row_count=LongType(),
    num_acoes=LongType(),
)

CLASS_SKETCHES = _schema(
    dt_particao=StringType(),
    tipo=StringType(),
    tickers=BinaryType(),
    names=BinaryType(),
    row_count=LongType(),
)

COMPOSITIONS = _schema(
    indice=StringType(),
    codigo=StringType(),
    dt_particao=StringType(),
    weight=DoubleType(),
)

ARRIVAL_EVENTS = _schema(
    event_id=LongType(), received_at=TimestampType(), body=StringType()
)

LAKE_OBJECTS = _schema(
    object_key=StringType(), size_bytes=LongType(), modified_at=TimestampType()
)

CATALOG_PARTITIONS = _schema(
    folder=StringType(),
    dt_particao=StringType(),
    codigo=StringType(),
    registered_at=TimestampType(),
)
