"""Builders for small input tables and files. All test data is synthetic."""

import io
import zipfile
from datetime import datetime, timedelta
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

YEARS = range(2018, 2026)

_ID = pa.int64()
_INT = pa.int32()
_TEXT = pa.string()
_TIME = pa.timestamp("us")
_DELIVERY_FIELDS = {
    "file_path": _TEXT,
    "delivered_at": _TIME,
    "file_bytes": pa.binary(),
}

SCHEMAS = {
    "landing_lines": {
        "document_id": _ID,
        "line_no": _INT,
        "version_no": _INT,
        "received_at": _TIME,
        "extract_year": _INT,
        **dict.fromkeys(
            ["dokumenttype", "landingsdato", "rundvekt", "forstehandsverdi"], _TEXT
        ),
        **dict.fromkeys(["vessel_id", "receiver_id"], _ID),
        **dict.fromkeys(["species_code", "gear", "grade"], _TEXT),
        "replaces_id": _ID,
        "remark": _TEXT,
    },
    "crosstab_rows": {
        "sheet_id": _ID,
        "row_no": _INT,
        "receiver_id": _ID,
        "origin": _TEXT,
        "published_at": _TIME,
        **dict.fromkeys(
            ["month_name", *(f"y{year}" for year in YEARS), "totalt"], _TEXT
        ),
    },
    "extract_archives": {"archive_id": _ID, **_DELIVERY_FIELDS},
    "export_files": {"file_id": _ID, **_DELIVERY_FIELDS},
    "inbox_files": {"file_id": _ID, **_DELIVERY_FIELDS},
    "weigh_tickets": {
        **dict.fromkeys(["ticket_id", "receiver_id"], _ID),
        "weighed_on": pa.date32(),
        "rundvekt": _TEXT,
    },
    "vessel_register": {
        "entry_id": _ID,
        "vessel_id": _ID,
        "valid_from": pa.date32(),
        "vessel_name": _TEXT,
        "flag": _TEXT,
        "length_m": pa.float64(),
    },
    "receivers": {"receiver_id": _ID, "receiver_name": _TEXT, "region_name": _TEXT},
    "species": dict.fromkeys(["species_code", "species_name", "parent_code"], _TEXT),
}

LEDGER_HEADER = "Dokumenttype (kode);Landingsdato;Rundvekt;Førstehandsverdi"


def line(document_id: int, **overrides) -> dict:
    """Build a ledger row from sales line defaults, applying any ``overrides``."""
    return {
        "document_id": document_id,
        "line_no": 1,
        "version_no": 0,
        "received_at": datetime(2024, 1, 16),
        "extract_year": 2024,
        "dokumenttype": "0",
        "landingsdato": "2024-01-15",
        "rundvekt": "1",
        "forstehandsverdi": "10",
        "vessel_id": 1,
        "receiver_id": 1,
        "species_code": "cod",
        **overrides,
    }


def make_sheet_row(
    sheet_id: int, row_no: int, month_name: str | None, **overrides
) -> dict:
    """Build a sheet row for the ``crosstab_rows`` table."""
    return {
        "sheet_id": sheet_id,
        "row_no": row_no,
        "receiver_id": 1,
        "origin": "domestic",
        "published_at": datetime(2025, 1, 1),
        "month_name": month_name,
        **overrides,
    }


def make_delivery(
    delivery_id: int, path: str, content: bytes | str, day: int | None = None
) -> dict:
    """Build an archive or export delivery row; higher IDs arrive later unless ``day`` is given."""
    return {
        "archive_id": delivery_id,
        "file_id": delivery_id,
        "file_path": path,
        "delivered_at": datetime(2025, 1, 1)
        + timedelta(delivery_id if day is None else day),
        "file_bytes": content.encode() if isinstance(content, str) else content,
    }


def make_zip(
    members: dict[str, bytes | str], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Build a ZIP archive containing the given members in order."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def make_streamed_zip(
    members: dict[str, bytes | str], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Build a ZIP archive on a non-seekable stream, so its local file headers omit the sizes."""
    buffer = io.BytesIO()
    stream = SimpleNamespace(write=buffer.write, flush=buffer.flush)
    with zipfile.ZipFile(stream, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def make_extract(
    delivery_id: int, year: int, *records: str, office: str = "a", **overrides
) -> dict:
    """Build a delivery row for a yearly extract with the standard header and the given records."""
    content = make_zip({"ledger.csv": "\n".join([LEDGER_HEADER, *records])})
    return make_delivery(
        delivery_id, f"{office}/fangstdata_{year}.csv.zip", content, **overrides
    )


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema; missing columns are null."""
    return pa.Table.from_pylist(rows, pa.schema(SCHEMAS[table_name]))


def make_input_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Build a DataFrame with the named input table's schema."""
    table = make_arrow_table(table_name, rows)
    schema = from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    return spark.createDataFrame(table, schema)


def make_df_from_csv(spark: SparkSession, text: str) -> DataFrame:
    """Parse semicolon-delimited text into string columns, treating empty cells as null."""
    header, *records = (record.split(";") for record in text.strip("\n").split("\n"))
    columns = {
        str(i): pa.array([cell or None for cell in cells], _TEXT)
        for i, cells in enumerate(zip(*records))
    }
    return spark.createDataFrame(pa.table(columns)).toDF(*header)


def write_table(
    data_dir: Path, table_name: str, rows: list[dict], part_name: str = "rows"
) -> Path:
    """Add a Parquet file to the named table in ``data_dir`` and return the table's path."""
    path = data_dir / f"{table_name}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table_name, rows), path / f"{part_name}.parquet")
    return path


def create_data_dir(data_dir: Path, **tables: list[dict]) -> str:
    """Create a data directory with the given tables; all other input tables are empty."""
    for table_name in SCHEMAS:
        write_table(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)


def list_table_files(data_dir: str, table_name: str) -> list[str]:
    """List the Parquet files of a table stored as either a single file or a directory."""
    path = Path(data_dir, f"{table_name}.parquet")
    return sorted(map(str, path.glob("*.parquet"))) if path.is_dir() else [str(path)]


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read all rows of a table as dicts."""
    return [
        row
        for file in list_table_files(data_dir, table_name)
        for row in pq.read_table(file).to_pylist()
    ]


def read_csv_lines(path: str) -> list[str]:
    """Read the lines of a CSV table written by Spark, in part-file order."""
    part_files = sorted(Path(path).glob("*.csv"))
    return [
        csv_line
        for part_file in part_files
        for csv_line in part_file.read_text().splitlines()
    ]
