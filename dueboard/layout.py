"""Keys, column layouts and Macedonian labels for the export and the report."""

from dataclasses import dataclass

# A snapshot is one complete export of a desk. Ticket IDs are only unique within a desk.
SNAPSHOT_KEY = ("mailbox_id", "as_of")
TICKET_KEY = ("mailbox_id", "ticket_id")
MESSAGE_KEY = ("mailbox_id", "message_id")

# Columns A to V of the export sheet, with headers for the columns used in reports.
EXPORT_LAYOUT = (
    ("ticket_id", "Пречка"),
    ("line_id", "LineID"),
    ("ticket_status", "Статус"),
    ("col_d", None),
    ("reported_at", "Дата на пријава"),
    ("col_f", None),
    ("col_g", None),
    ("col_h", None),
    ("col_i", None),
    ("category", "Категорија"),
    ("col_k", None),
    ("col_l", None),
    ("group_id", "Групна"),
    (
        "group_class",
        "Групна Kласификација",
    ),  # The export spells this header with a Latin K.
    ("col_o", None),
    ("classification", "Класификација"),
    ("region", "Име на регион"),
    ("last_remark", "Last remark WFM"),
    ("technician", "Техничар"),
    ("order_status", "Статус налог"),
    ("queue", "Доделена група"),
    ("deadline", "Посакуван крај"),
)
EXPORT_HEADER_ROW = 2
EXPORT_COLUMNS = tuple(name for name, _ in EXPORT_LAYOUT)
EXPORT_HEADERS = {name: header for name, header in EXPORT_LAYOUT if header}
TICKET_COLUMNS = tuple(name for name in EXPORT_HEADERS if name != "classification")

BUCKETS = ("breached", "due_soon", "on_track")
MEASURES = (*BUCKETS, "total")

# Values of the row_kind column, and the labels for subtotal and grand total rows.
DETAIL = "detail"
SUBTOTAL = "subtotal"
GRAND = "grand"
SUBTOTAL_SUFFIX = " - Вкупно"
GRAND_TOTAL_LABEL = "ВКУПНО"

# Prefix for a report's email subject and file name, followed by the report date.
REPORT_NAME_PREFIX = "Lista na precki - TT "

# Column headers displayed in the workbook and the email.
REPORT_HEADERS = {
    **EXPORT_HEADERS,
    "sla_status": "Status",
    "breached": "Веќе пробиена",
    "due_soon": "Пробиена утре 4PM",
    "on_track": "Тековна",
    "total": "Вкупно",
    "label": "A",
    "value": "B",
}

# Row labels of the summary sheet, keyed by metric, in sheet order.
SUMMARY_LABELS = {
    "open_count": "Вкупно отворени пречки на Ниво 3",
    "due_today_count": "Вкупно пречки чиј рок е пробиен денес",
    "due_soon_count": "Вкупно пречки чиј рок ќе биде пробиен утре во 16 часот",
    "group_due_count": "Вкупно групни пречки чиј рок ќе биде пробиен утре во 16 часот",
    "standalone_share": "Процент на единечни пречки кои не се поврзани со групен прекин од вкупниот број на пречки чиј рок ќе биде пробиен утре во 16 часот",
}


@dataclass(frozen=True)
class ReportTable:
    """Definition of a report table and its worksheet.

    Attributes:
        name: Table name used in the library and in storage.
        sheet_name: Worksheet name.
        columns: Columns displayed to recipients, in order.
        order: Column to sort the rows by.
        hidden: Whether the sheet is hidden.
    """

    name: str
    sheet_name: str
    columns: tuple[str, ...]
    order: str = "report_row"
    hidden: bool = False

    @property
    def measures(self) -> tuple[str, ...]:
        """The count columns. Tables with count columns also have total rows."""
        return tuple(name for name in self.columns if name in MEASURES)

    @property
    def labels(self) -> tuple[str, ...]:
        """The displayed columns that are not measures."""
        return tuple(name for name in self.columns if name not in self.measures)

    @property
    def has_subtotals(self) -> bool:
        """Whether the counts are grouped by region, with a subtotal row per region."""
        return bool(self.measures) and "region" in self.columns

    @property
    def stored_columns(self) -> tuple[str, ...]:
        """All columns of the table except the report key columns."""
        return (self.order, *(["row_kind"] if self.measures else []), *self.columns)


_TICKET_SHEET_COLUMNS = (*TICKET_COLUMNS, "sla_status")

# Report tables, with the sheet names that recipients are familiar with.
ALL_TICKETS = ReportTable(
    "all_tickets", "Pomoshen", _TICKET_SHEET_COLUMNS, "row_no", hidden=True
)
SUMMARY = ReportTable("summary_table", "Summery", ("label", "value"))
BACKLOG_MATRIX = ReportTable(
    "backlog_matrix", "Overdue Utre", ("region", "technician", *BUCKETS, "total")
)
GROUP_OUTAGES = ReportTable(
    "group_outages", "Overdue Grupni Utre", ("region", "group_class", "total")
)
OVERDUE_TODAY = ReportTable(
    "overdue_today", "Overdue Sega", ("region", "technician", "total"), hidden=True
)
ACTIVE_TICKETS = ReportTable("active_tickets", "Data", _TICKET_SHEET_COLUMNS, "row_no")
QUEUE_BREAKDOWN = ReportTable("queue_breakdown", "CSOD", ("classification", "total"))

# In sheet order.
REPORT_TABLES = (
    ALL_TICKETS,
    SUMMARY,
    BACKLOG_MATRIX,
    GROUP_OUTAGES,
    OVERDUE_TODAY,
    ACTIVE_TICKETS,
    QUEUE_BREAKDOWN,
)
COUNT_TABLES = tuple(table for table in REPORT_TABLES if table.measures)
REGION_TABLES = tuple(table for table in REPORT_TABLES if table.has_subtotals)
MAILED_TABLES = (BACKLOG_MATRIX, GROUP_OUTAGES, QUEUE_BREAKDOWN)


def get_report_table(
    name: str, tables: tuple[ReportTable, ...] = REPORT_TABLES
) -> ReportTable:
    """Look up a report table by name, raising ``ValueError`` if it is not in ``tables``."""
    tables_by_name = {table.name: table for table in tables}
    if name not in tables_by_name:
        raise ValueError(
            f"Unknown report table {name!r}; choose from {', '.join(tables_by_name)}"
        )
    return tables_by_name[name]
