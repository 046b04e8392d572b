"""Awkward rows for every table. All are made up for the tests, the corrupted texts included."""

import json
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from abasto.sources.tables import SCHEMAS, get_table_path
from tests.support import make_arrow_table

CSV_HEADER = ",Producto,Cant,Unidad,Valor Unitario,Entrega Emision GRE"
NOON = datetime(2025, 3, 1, 12)
LAST_DAY = date(2025, 3, 15)


def _make_raw_sales() -> list[tuple]:
    def line(
        product="SAL X 2 KG", packs="2", unit="UND", price="3,5", day="01/05/2024"
    ) -> tuple:
        return 7, product, packs, unit, price, day

    numbers = [
        None,
        " ",
        "1e400",
        "1e1",
        "+.5",
        "5.",
        ".",
        "0x10",
        "inf",
        "1 2",
        "\t3\n",
        "٣",
        "-1",
    ]
    days = [
        None,
        '"1/5/2024"',
        '" 1/5/2024"',
        "13/01/2024",
        "02/29/2023",
        "2024-1-5",
        "01/05/1677",
        "2024-01-05 23:59:59",
        "2024-01-05 24:00:00",
        "2024-01-05T10:00:00",
        " 01/05/2024\n",
    ]
    names = [
        None,
        " ",
        "X 3 KG",
        "NA X 2 L",
        "AGUA X 0 L",
        "LATEX",
        "TE\xa0x\t3\xa0kgs X",
        "𝒜 X 1.2.3 L",
    ]
    return [
        *(line(packs=text) for text in numbers),
        *(line(price=text) for text in numbers),
        *(line(day=text) for text in days),
        *(line(product=name) for name in names for _ in range(15)),
        *[line(product="CATORCE")] * 14,
        *[line(product="X 1 UND", day="03/20/2025")] * 280,
        line(unit=None),
    ]


def _make_sales_csv_files() -> list[tuple]:
    record = "1,SAL,2,KG,3,01/05/2024"
    contents = [
        None,
        "\n\r\n",
        CSV_HEADER,
        f"\ufeff\r\n{CSV_HEADER}\r\n\r\n{record}\r\n{record},extra\r\n2,SAL\r\n \r\n{record}",
        f'{CSV_HEADER}\n"","SAL ""FINA"",\r\n\nX 2 KG","NA",KG,"1,5",1/5/2024\n,,,,,\n',
        f"Producto,Cant,Unidad,Valor Unitario,Entrega Emision GRE\n{record}\n",
        'Cant,"Cant",Cant,Entrega Emision GRE,Valor Unitario,Unidad,Producto\n1,2,3,4,5,6,7\n',
    ]
    files = [
        (9000 + at, "odd.csv", NOON, content) for at, content in enumerate(contents)
    ]
    return files + files[3:5]


def _make_sales_history() -> list[tuple]:
    def lines(
        product: str | None, count: int, price: float | None, loaded_ago: int = 30
    ) -> list:
        days = (LAST_DAY - timedelta(days=30 + at % 90) for at in range(count))
        loaded_on = LAST_DAY - timedelta(days=loaded_ago)
        return [(product, day.day % 5 - 2.0, price, day, loaded_on) for day in days]

    return [
        *lines("SIN PRECIO", 276, None),
        *lines("JUSTO", 275, 1.0),
        # Becomes frequent with the latest load.
        *lines("ｚ NUEVO", 275, 2.0),
        *lines("ｚ NUEVO", 1, 2.0, loaded_ago=0),
        # Changes its usual price only if both loads' lines at the new price are added up.
        *lines("𝒜 REBAJADO", 150, 5.0),
        *lines("𝒜 REBAJADO", 149, 4.0),
        *lines("𝒜 REBAJADO", 1, 4.0, loaded_ago=0),
        ("", 1.0, 1.0, date(2023, 8, 30), LAST_DAY),
        (' "A",\r\nB\\ ', 0.1, 1e-7, LAST_DAY, LAST_DAY),
        ("NA", -1.0, 1e21, LAST_DAY, LAST_DAY),
        (None, 1.0, 1.0, date(2020, 1, 1), LAST_DAY),
    ]


def _make_forecast_requests() -> list[tuple]:
    names = [
        "UNA LINEA",
        "NULOS",
        "DEVUELTO",
        "SIN FECHA",
        "UNA LINEA",
        "una linea",
        None,
        7,
    ]
    products = [
        {"productName": name, "price": 2} for name in [*names, "SIN PRECIO X 2 KG"]
    ]
    requests = [
        {"date": "2024-02-27", "days": 4, "products": products},
        {"date": "2024-01-01", "days": 0, "products": products},
        {"date": "2030-12-31", "season": "invierno", "products": products},
        {"date": "2024-02-27", "days": -3, "season": 4, "products": None},
        {"date": "2024-02-30"},
        {"date": "2024-02-27", "days": 2.0},
        {"date": "2024-02-27", "days": 2**31},
        {"date": "2024-02-27", "products": [None]},
        {"date": "2024-02-27", "products": [{"price": "2"}]},
        {"date": "2024-02-27", "products": {"productName": "NULOS"}},
        [{"date": "2024-02-27"}],
    ]
    bodies = [*map(json.dumps, requests), None, "", '{"date": "2024-02-27"} x']
    rows = [(9000 + at, NOON, body) for at, body in enumerate(bodies)]
    return rows + rows[:1] * 2


def _make_past_predictions() -> list[tuple]:
    pairs = [
        (2.0, 2.5),
        (2.0, 3.5),
        (None, 1.0),
        (2.0, None),
        (-1e-5, 9.0),
        (-4.0, -4.0),
    ]
    rows = [(90, "RARO", date(2023, 1, 1 + at), *pair) for at, pair in enumerate(pairs)]
    flat = [(91, "PLANO", date(2023, 1, day), 3.0, 3.2) for day in (1, 2, 4)]
    return [*rows, *rows, *flat, (92, "NADA", date(2023, 1, 1), None, None)]


EDGE_CASE_ROWS = {
    "raw_sales": _make_raw_sales(),
    "sales_csv_files": _make_sales_csv_files(),
    "sales_history": _make_sales_history(),
    "products": [
        (9001, "UNA LINEA"),
        (9002, "NULOS"),
        (9003, "DEVUELTO"),
        (9004, "DEVUELTO"),
        (9005, "SIN FECHA"),
        (9006, None),
        (9007, "SIN PRECIO X 2 KG "),
    ],
    # The last time does not exist in the tests' time zone.
    "order_headers": [
        (9001, datetime(2024, 2, 27)),
        (9002, None),
        (9003, datetime(2024, 9, 8, 0, 30)),
    ],
    "order_details": [
        (9001, 9001, 9001, 7.0),
        (9002, 9001, 9002, None),
        (9003, 9003, 9002, None),
        (9004, 9003, 9003, -5.0),
        (9005, 9001, 9004, -1.0),
        (9006, 9001, 9004, 0.1),
        (9007, 9002, 9005, 4.0),
        (9008, 9003, 9005, None),
        (9009, 9003, 9005, 6.0),
        (9010, 9001, 9006, 1.0),
        (9011, None, None, None),
        (9012, 99999, 99999, 1.0),
    ],
    "forecast_requests": _make_forecast_requests(),
    "past_predictions": _make_past_predictions(),
    "model_trees": [],
}


def write_edge_case_tables(source: str, target: str) -> None:
    """Copy a data folder, adding ``ODD_ROWS`` to its tables."""
    for name, rows in EDGE_CASE_ROWS.items():
        odd = make_arrow_table(rows, SCHEMAS[name])
        usual = pq.read_table(get_table_path(source, name), columns=odd.column_names)
        pq.write_table(
            pa.concat_tables([usual.cast(odd.schema), odd]),
            get_table_path(target, name),
        )
