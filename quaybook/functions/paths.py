"""Extract metadata from input file paths."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, substring_index

from quaybook.vocabulary import EXTRACT_FILENAME_TEMPLATE


def file_name(path: Column) -> Column:
    """Return the part of the path after the last slash."""
    return substring_index(path, "/", -1)


def folder_name(path: Column) -> Column:
    """Return the parent directory, or an empty string if the path has no slash."""
    return regexp_extract(path, r"(?s)^(.*)/", 1)


def extract_year(path: Column, template: str = EXTRACT_FILENAME_TEMPLATE) -> Column:
    """Extract the four-digit year from a file name; null unless it matches ``template`` exactly."""
    prefix, suffix = (re.escape(part) for part in template.split("{year}"))
    return regexp_extract(
        file_name(path), rf"^{prefix}(\d{{4}}){suffix}\z", 1
    ).try_cast("int")
