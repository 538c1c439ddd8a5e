"""SQL dialect differences between the supported databases."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, date, datetime
from decimal import Decimal


@dataclass(frozen=True)
class Dialect:
    """Database-specific syntax for identifiers, literals, row limits and the current timestamp."""

    limited_select: str
    clock: str = "LOCALTIMESTAMP"
    name_quotes: str = '""'
    text_literal: str = "'{}'"
    date_literal: str = "DATE '{}'"
    timestamp_literal: str = "TIMESTAMP '{}'"
    whole_second_literal: str | None = None
    backslash_escapes: bool = False

    def name(self, column_name: str) -> str:
        """Quote a column name."""
        open_quote, close_quote = self.name_quotes
        return (
            open_quote + column_name.replace(close_quote, close_quote * 2) + close_quote
        )

    def literal(self, value: object) -> str:
        """Format ``value`` as an escaped SQL literal. Timezone-aware datetimes are converted to UTC."""
        if isinstance(value, str):
            text = value.replace("\\", "\\\\") if self.backslash_escapes else value
            return self.text_literal.format(text.replace("'", "''"))
        if isinstance(value, datetime):
            value = (
                value.astimezone(UTC).replace(tzinfo=None) if value.tzinfo else value
            )
            preferred_template = (
                None if value.microsecond else self.whole_second_literal
            )
            return (preferred_template or self.timestamp_literal).format(
                value.isoformat(" ")
            )
        if isinstance(value, date):
            return self.date_literal.format(value.isoformat())
        if isinstance(value, float):
            return f"{value:.17E}"
        if isinstance(value, (int, Decimal)) and not isinstance(value, bool):
            return f"{Decimal(value):f}"
        raise ValueError(f"no SQL constant for {value!r}")

    def first_rows(self, select_list: str, table: str, limit: int) -> str:
        """Build a query for up to ``limit`` arbitrary rows of ``table``."""
        return self.limited_select.format(
            columns=select_list, table=table, limit=int(limit)
        )


_LIMIT = "SELECT {columns} FROM {table} LIMIT {limit}"
_DB2 = Dialect(
    "SELECT {columns} FROM {table} FETCH FIRST {limit} ROWS ONLY",
    clock="CURRENT TIMESTAMP",
    date_literal="DATE('{}')",
    timestamp_literal="TIMESTAMP('{}')",
)
_MYSQL = Dialect(_LIMIT, name_quotes="``", backslash_escapes=True)

# Dialects keyed by JDBC subprotocol (the part of the URL after "jdbc:").
_DIALECTS = {
    "oracle": Dialect(
        "SELECT {columns} FROM {table} WHERE ROWNUM <= {limit}",
        # Comparing a DATE column with a TIMESTAMP implicitly casts the column, which can prevent index use.
        whole_second_literal="TO_DATE('{}', 'YYYY-MM-DD HH24:MI:SS')",
    ),
    "mysql": _MYSQL,
    "mariadb": _MYSQL,
    "sqlserver": Dialect(
        "SELECT TOP {limit} {columns} FROM {table}",
        clock="SYSDATETIME()",
        name_quotes="[]",
        text_literal="N'{}'",
        date_literal="CAST('{}' AS DATE)",
        timestamp_literal="CAST('{}' AS DATETIME2)",
    ),
    "postgresql": Dialect(_LIMIT, text_literal="E'{}'", backslash_escapes=True),
    "db2": _DB2,
    "derby": _DB2,
}


def get_dialect(url: str) -> Dialect:
    """Return the dialect for a JDBC URL based on its subprotocol, ignoring host and database names."""
    scheme, _, rest = url.lower().partition(":")
    vendor = rest.partition(":")[0]
    if scheme != "jdbc" or vendor not in _DIALECTS:
        supported_prefixes = ", ".join(f"jdbc:{name}:" for name in _DIALECTS)
        raise ValueError(
            f"the database URL must start with one of {supported_prefixes}"
        )
    return _DIALECTS[vendor]
