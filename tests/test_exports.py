"""Tests for point-of-sale CSV exports and the cleaned CSV. All file contents are synthetic."""

import csv
import io
import random
from datetime import date, datetime

import pytest
from py4j.protocol import Py4JJavaError

from abasto.errors import InputError
from abasto.sources import exports
from abasto.sources.tables import SCHEMAS
from tests.odd_rows import CSV_HEADER
from tests.support import frame, collect_sorted_tuples

REQUIRED_COLUMNS = CSV_HEADER.split(",")[1:]


def deliveries(spark, *contents):
    rows = [
        (file_id, "till.csv", datetime(2024, 1, 1), text)
        for file_id, text in enumerate(contents)
    ]
    return frame(spark, rows, SCHEMAS["sales_csv_files"])


def test_random_csv_files_round_trip(spark):
    rng = random.Random(1)
    contents, expected = [], []
    for file_id in range(60):
        header = ["label", *rng.sample([*REQUIRED_COLUMNS, "Cant", "Cliente"], 7)]
        buffer = io.StringIO()
        writer = csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        )
        writer.writerow(header)
        for record_no in range(1, rng.randint(1, 9)):
            fields = [
                "".join(rng.choices('añ ,"\r\n\\', k=rng.randint(0, 4)))
                for _ in range(rng.randint(2, 9))
            ]
            writer.writerow(fields)
            padded = [field or None for field in fields] + [None] * len(header)
            if len(fields) <= len(header):
                expected_fields = (
                    padded[header.index(name)] for name in ["label", *REQUIRED_COLUMNS]
                )
                expected.append((file_id, record_no, *expected_fields))
        contents.append(buffer.getvalue())

    duplicated_files = deliveries(spark, *contents).union(deliveries(spark, *contents))
    records = exports.filter_accepted_records(exports.parse_records(duplicated_files))
    assert collect_sorted_tuples(records.drop("arrived_at")) == expected


def test_quarantines_invalid_files_and_records_with_extra_fields(spark):
    files = deliveries(
        spark, None, ",Producto,Cant\n1,SAL,2", f"{CSV_HEADER}\n1,SAL\n2,a,b,c,d,e,f"
    )
    rejected_df = exports.filter_rejected_records(exports.parse_records(files))
    assert collect_sorted_tuples(rejected_df.drop("file_name")) == [
        (0, None, "empty", None),
        (1, None, "missing_headers", "Unidad, Valor Unitario, Entrega Emision GRE"),
        (2, 2, "too_many_fields", "2,a,b,c,d,e,f"),
    ]


def test_large_file_with_long_field_is_not_truncated(spark):
    name = 'a ""b"",\n' * 20_000
    files = deliveries(
        spark, f"{CSV_HEADER}\n" + "1,SAL,2,KG,3,1/5/2024\n" * 20_000 + f'2,"{name}"'
    )
    records = exports.filter_accepted_records(exports.parse_records(files))
    last_record_df = records.filter("line_label = '2'")
    assert collect_sorted_tuples(last_record_df, "record_no", "producto") == [
        (20_001, name.replace('""', '"'))
    ]


def test_read_deliveries_loads_all_files_in_directory(spark, tmp_path):
    (tmp_path / "a.csv").write_text(f"{CSV_HEADER}\n1,SAL,2,KG,3,1/5/2024\n")
    (tmp_path / "b.csv").write_text(
        f"n,{','.join(reversed(REQUIRED_COLUMNS))}\r\n1,1/6/2024,4,L,5,TÉ"
    )
    records = exports.parse_records(exports.read_deliveries(spark, str(tmp_path)))
    assert collect_sorted_tuples(records, "file_name", "producto", "cant") == [
        ("a.csv", "SAL", "2"),
        ("b.csv", "TÉ", "5"),
    ]


def test_read_raw_sales_resolves_columns_by_header(spark, tmp_path):
    path = tmp_path / "export.csv"
    path.write_text(
        f'\ufeff{CSV_HEADER},Nota\n4,"SAL ""A""\nB",NA,,"1,5", 1/5/2024,x\n'
    )
    raw_sales = exports.read_raw_sales(spark, str(path))
    assert collect_sorted_tuples(raw_sales) == [
        (4, 'SAL "A"\nB', None, None, "1,5", " 1/5/2024")
    ]


def test_header_mismatch_between_files_raises(spark, tmp_path):
    (tmp_path / "a.csv").write_text(f"{CSV_HEADER}\n1,SAL,2,KG,3,1/5/2024\n")
    (tmp_path / "b.csv").write_text(
        f",{','.join(reversed(REQUIRED_COLUMNS))}\n1,1/6/2024,4,L,5,TE\n"
    )
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        exports.read_raw_sales(spark, str(tmp_path), multi_line=False).collect()


def test_rejects_export_missing_required_columns(spark, tmp_path):
    (tmp_path / "export.csv").write_text(",Producto,Cant,Unidad\n")
    with pytest.raises(InputError, match="Valor Unitario, Entrega Emision GRE"):
        exports.read_raw_sales(spark, str(tmp_path))


@pytest.mark.parametrize("read", [exports.read_raw_sales, exports.read_deliveries])
def test_missing_input_error_includes_path(spark, tmp_path, read):
    with pytest.raises(InputError, match="nowhere"):
        read(spark, str(tmp_path / "nowhere"))
