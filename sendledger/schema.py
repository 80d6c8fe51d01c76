"""The expected report layout and the schemas of the load's target tables."""

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
DECIMAL = DoubleType()
INTEGER = LongType()
TIME = TimestampNTZType()
BOOLEAN = BooleanType()

MAX_EMAIL_LENGTH = 100
MAX_FILE_NAME_LENGTH = 100
MAX_MESSAGE_LENGTH = 255
INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1


@dataclass(frozen=True)
class ReportField:
    """A report field's header name, column name, data type and optional maximum length."""

    header: str
    column: str
    data_type: DataType
    max_length: int | None = None


# Report fields in their expected order, with the character limits of the fact table.
REPORT_FIELDS = (
    ReportField("email", "email", TEXT, MAX_EMAIL_LENGTH),
    ReportField("jyv", "jyv", DECIMAL),
    ReportField("Badmail", "badmail", TEXT, 20),
    ReportField("Baja", "baja", TEXT, 2),
    ReportField("Fecha envio", "fecha_envio", TIME),
    ReportField("Fecha open", "fecha_open", TIME),
    ReportField("Opens", "n_opens", INTEGER),
    ReportField("Opens virales", "opens_virales", INTEGER),
    ReportField("Fecha click", "fecha_click", TIME),
    ReportField("Clicks", "n_clicks", INTEGER),
    ReportField("Clicks virales", "clicks_virales", INTEGER),
    ReportField("Links", "links", TEXT, 25),
    ReportField("IPs", "ips", TEXT, 50),
    ReportField("Navegadores", "navegadores", TEXT, 100),
    ReportField("Plataformas", "plataformas", TEXT, 100),
)

HEADER_NAMES = tuple(field.header for field in REPORT_FIELDS)
REPORT_COLUMNS = tuple(field.column for field in REPORT_FIELDS)
TIME_COLUMNS = tuple(field.column for field in REPORT_FIELDS if field.data_type == TIME)
COUNTER_COLUMNS = tuple(
    field.column for field in REPORT_FIELDS if field.data_type == INTEGER
)
ROW_KEY = ("file_name", "row_no")

FIRST_VISIT = "fecha_primera_visita"
LAST_VISIT = "fecha_ultima_visita"
TOTAL_VISITS = "visitas_totales"
YEAR_VISITS = "visitas_anio_actual"
MONTH_VISITS = "visitas_mes_actual"
VISIT_COUNTERS = (TOTAL_VISITS, YEAR_VISITS, MONTH_VISITS)
VISITOR_COLUMNS = ("email", FIRST_VISIT, LAST_VISIT, *VISIT_COUNTERS)


def struct_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class TableSpec:
    """A table definition: surrogate key, two audit timestamps, data columns and lineage columns.

    Lineage columns (``tracing``) record a row's source run and report, or its last change.
    They are null for externally loaded history, and are excluded from exports.
    The remaining attributes define the table's constraints in a relational database.
    """

    name: str
    id_column: str
    content: dict[str, DataType]
    tracing: dict[str, DataType]
    required: tuple[str, ...]
    text_limits: dict[str, int]
    unique_texts: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        """The published column names, excluding lineage columns."""
        return [self.id_column, "created_at", "updated_at", *self.content]

    @property
    def schema(self) -> StructType:
        """The full storage schema, including lineage columns."""
        audit_columns = {
            self.id_column: INTEGER,
            "created_at": TIME,
            "updated_at": TIME,
        }
        return struct_of(**audit_columns, **self.content, **self.tracing)


FACTS = TableSpec(
    name="estadistica",
    id_column="id_estadistica",
    content={field.column: field.data_type for field in REPORT_FIELDS},
    tracing={"file_name": TEXT, "row_no": INTEGER, "run_id": TEXT},
    required=("email", *COUNTER_COLUMNS),
    text_limits={
        field.column: field.max_length for field in REPORT_FIELDS if field.max_length
    },
)
VISITORS = TableSpec(
    name="visitante",
    id_column="id_visitas",
    content={"email": TEXT, FIRST_VISIT: TIME, LAST_VISIT: TIME}
    | dict.fromkeys(VISIT_COUNTERS, INTEGER),
    tracing={"outcome": TEXT, "runs_touched": INTEGER},
    required=("email", *VISIT_COUNTERS),
    text_limits={"email": MAX_EMAIL_LENGTH},
    unique_texts=("email",),
)
ERRORS = TableSpec(
    name="errores",
    id_column="id_error",
    content={"name_register": TEXT, "message_error": TEXT},
    tracing={"error_code": TEXT, "row_no": INTEGER, "detail": TEXT, "run_id": TEXT},
    required=("name_register", "message_error"),
    text_limits={
        "name_register": MAX_FILE_NAME_LENGTH,
        "message_error": MAX_MESSAGE_LENGTH,
    },
)
RUN_LOG = TableSpec(
    name="bitacora",
    id_column="id_bitacora",
    content={
        "registers_founds": INTEGER,
        "registers_corrects": INTEGER,
        "processing_time": DECIMAL,
    },
    tracing={"run_id": TEXT},
    required=("registers_founds", "registers_corrects", "processing_time"),
    text_limits={},
)
STORED_TABLES = (FACTS, VISITORS, ERRORS, RUN_LOG)
QUARANTINE_SCHEMA = struct_of(
    file_name=TEXT,
    row_no=INTEGER,
    **dict.fromkeys(REPORT_COLUMNS, TEXT),
    reason=TEXT,
    loaded_at=TIME,
)

# Schemas of all tables in a data directory. Narrower numeric types are widened on read.
TABLE_SCHEMAS = {
    "inbox_files": struct_of(file_name=TEXT, arrived_at=TIME),
    "inbox_lines": struct_of(file_name=TEXT, line_no=INTEGER, line_text=TEXT),
    "report_rows": struct_of(
        file_name=TEXT,
        row_no=INTEGER,
        arrived_at=TIME,
        **dict.fromkeys(REPORT_COLUMNS, TEXT),
    ),
    "mail_domains": struct_of(domain_name=TEXT, accepts_mail=BOOLEAN),
    **{table.name: table.schema for table in STORED_TABLES},
}
