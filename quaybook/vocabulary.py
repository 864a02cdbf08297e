"""Keywords, codes and file names used in Norwegian landing statistics."""

from typing import NamedTuple

# Crosstab row labels, in calendar order.
MONTH_NAMES = (
    "januar",
    "februar",
    "mars",
    "april",
    "mai",
    "juni",
    "juli",
    "august",
    "september",
    "oktober",
    "november",
    "desember",
)

# Keywords and markers that identify special crosstab rows and cells.
HEADER_ROW_KEYWORD = "måned"
UNIT_CELL_KEYWORD = "rundvekt"
TOTAL_LABEL = "totalt"
ZERO_MARKER = "-"
SUPPRESSED_MARKER = "."

# Document type codes.
SALES_NOTE_CODE = 0
LANDING_NOTE_CODE = 1

# Tokens that spreadsheets and statistics tools use for missing values.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


class ColumnAliases(NamedTuple):
    """Accepted header names for each ledger field, in priority order."""

    date: tuple[str, ...]
    code: tuple[str, ...]
    weight: tuple[str, ...]
    value: tuple[str, ...]


# Headers of the yearly ledger extracts.
LEDGER_ALIASES = ColumnAliases(
    date=("landingsdato", "landings_dato", "landingsdato (yyyy-mm-dd)"),
    code=("dokumenttype (kode)", "dokumenttype", "dokument_type"),
    weight=("rundvekt", "kvantum_rundvekt", "kvantum (rundvekt)"),
    value=("forstehandsverdi", "førstehandsverdi", "forstehands_verdi"),
)

# Headers of standalone exports for domestic vessels.
DOMESTIC_ALIASES = ColumnAliases(
    date=("date", *LEDGER_ALIASES.date),
    code=(*LEDGER_ALIASES.code, "dokument type"),
    weight=LEDGER_ALIASES.weight,
    value=(*LEDGER_ALIASES.value, "forstehandsverdi (nok)", "førstehandsverdi (nok)"),
)

# Headers of standalone exports for foreign vessels, which are not filtered by document type.
FOREIGN_ALIASES = ColumnAliases(
    date=("date", *LEDGER_ALIASES.date),
    code=(),
    weight=(*LEDGER_ALIASES.weight, "qty_kg", "quantity_kg"),
    value=("forstehandsverdi", "førstehandsverdi", "value_nok", "price_nok"),
)


class Origin(NamedTuple):
    """A separately reported fleet, with its input file names and output dataset name."""

    name: str
    crosstab_file: str
    ledger_file: str
    dataset: str
    aliases: ColumnAliases


DOMESTIC = Origin(
    name="domestic",
    crosstab_file="landings_og_art.csv",
    ledger_file="sedler.csv",
    dataset="landings_no_monthly",
    aliases=DOMESTIC_ALIASES,
)
FOREIGN = Origin(
    name="foreign",
    crosstab_file="landings_og_art_utenland.csv",
    ledger_file="sedler_utenland.csv",
    dataset="landings_foreign_monthly",
    aliases=FOREIGN_ALIASES,
)
ORIGINS = (DOMESTIC, FOREIGN)

# File name substring that identifies foreign-vessel files.
FOREIGN_KEYWORD = "utenland"

# Spark patterns for non-standard date formats found in unvalidated files.
FALLBACK_DATE_FORMATS = ("yyyy/M/d", "d/M/yyyy", "yyyyMMdd")

# File name of a yearly ledger extract.
EXTRACT_FILENAME_TEMPLATE = "fangstdata_{year}.csv.zip"

# Candidate delimiters when inspecting only the header, in priority order.
HEADER_SEPARATORS = {"semicolon": ";", "comma": ",", "tab": "\t", "pipe": "|"}

# Candidate delimiters when sniffing all records of a file.
SNIFFED_SEPARATORS = {**HEADER_SEPARATORS, "colon": ":"}

# File rejection reasons, in priority order. Only the first one that applies is reported.
ERROR_CODES = (
    "not_zip",
    "no_csv",
    "bad_encoding",
    "empty",
    "surplus_field",
    "missing_column",
    "no_label",
    "no_year",
    "bad_number",
)
