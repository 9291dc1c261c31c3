import csv

import pytest

from lendgauge.bank.layouts import LAYOUTS
from lendgauge.bank.records import parquet_records


@pytest.fixture(scope="package")
def extracts_dir(spark, data_dir, tmp_path_factory):
    """Write each sample table as a CSV extract with the bank's header names, and return the directory."""
    output_dir = tmp_path_factory.mktemp("extracts")
    for table, layout in LAYOUTS.items():
        header_by_field = {field: header for header, field in layout.aliases.items()}
        rows = (
            parquet_records(spark, data_dir, table).select(*layout.raw_types).collect()
        )
        with (output_dir / layout.file_name).open(
            "w", encoding="latin-1", errors="replace", newline=""
        ) as file:
            writer = csv.writer(file, delimiter=";")
            writer.writerow(
                header_by_field.get(field, field) for field in layout.raw_types
            )
            writer.writerows(
                [" ".join(v.splitlines()) if isinstance(v, str) else v for v in row]
                for row in rows
            )
    return str(output_dir)
