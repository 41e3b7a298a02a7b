"""Small table exports dominated by edge cases: nulls, duplicates, ties, malformed text and invalid dates.

All data is synthetic, including the garbled names and the malformed JSON.
"""

from __future__ import annotations

import datetime as dt
import json
import random
from pathlib import Path

import pyarrow.parquet as pq

from snapshot_lake.sources.exports import EXPORT_SCHEMAS
from tests.support import arrow_table, composition_file, make_download, raw_row, utc

INDICES = ["A", "B", "C", "a", "É", "Z Z"]
DATES = [
    "20250430",
    "20250530",
    "20250531",
    "20250602",
    "20250630",
    "20250701",
    "20250730",
    "20250731",
    "20250801",
]
BAD_DATES = ["20250230", "2025073", "00000101", "latest"]
TICKERS = [*(f"T{i:02}" for i in range(14)), "t01", "T01 ", "Ç3", "A/B=%3", None]
NAMES = [
    "ALFA",
    "alfa",
    " ALFA ",
    "AÃ\x87O",
    'O "SUL", N\\NE',
    "a\r\nb\n",
    "Ａ",
    "\U0001d400",
    "x" * 5_000,
    None,
]
CLASSES = [
    "ON",
    "ON",
    "ON",
    "PN",
    "PN",
    "PNA",
    "PNB",
    "UNT",
    "on",
    "ON      NM",
    " ON",
    "A/B",
    None,
]
QUANTITIES = [
    *[
        "4.394.835.131",
        "1.000",
        "1.000",
        "0",
        "-1.000",
        "+7",
        " 12.000 ",
        ". 5",
        "1.5",
        "9.223.372.036.854.775.807",
    ],
    *["1,5", "1e3", "\t5", "5\n", "9.223.372.036.854.775.808", "٣", None],
]
WEIGHTS = [0.0, -1.5, 0.0005, 1.0005, 2.5, 2.5, 7.25, 12.0, 33.333, 250.0, None]


def write_edge_case_exports(output_dir: Path) -> None:
    rng = random.Random(7)
    raw_rows = _generate_raw_holdings(rng)
    downloads = _generate_downloads(rng)
    keys = sorted({row["object_key"] for row in raw_rows})
    tables = {
        "raw_holdings": raw_rows,
        "raw_reuploads": _generate_reuploads(rng, raw_rows),
        "refined_history": _generate_refined_history(rng),
        "downloads": downloads,
        "seen_downloads": _generate_listings(rng, downloads),
        "arrival_events": _generate_arrival_events(rng, keys),
        "lake_objects": _generate_lake_objects(rng, keys),
        "catalog_partitions": _generate_catalog_partitions(),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        pq.write_table(
            arrow_table(rows, EXPORT_SCHEMAS[name]), output_dir / f"{name}.parquet"
        )


def _generate_file_rows(
    rng: random.Random, index: str, date: str, **overrides
) -> list[dict]:
    uploaded_at = utc("2025-05-29 23:59:59") + dt.timedelta(
        days=rng.choice([0, 2, 32, 33, 63, 70]), seconds=1
    )
    tickers = rng.sample(TICKERS, rng.choice([1, 3, 12, len(TICKERS)]))
    rows = [
        raw_row(
            index,
            date,
            ticker,
            uploaded_at=uploaded_at - dt.timedelta(microseconds=rng.randrange(2)),
            acao=rng.choice(
                NAMES
                if ticker in TICKERS[:4]
                else [ticker and ticker[:2], ticker, None]
            ),
            tipo=rng.choice(CLASSES),
            qtde_teorica=rng.choice(QUANTITIES),
            part_percent=rng.choice(WEIGHTS),
            **overrides,
        )
        for ticker in tickers + rng.choices(tickers, k=2)
    ]
    return rows + rng.choices(rows, k=2)


def _generate_raw_holdings(rng: random.Random) -> list[dict]:
    rows = []
    for index in INDICES:
        last_snapshot: list[dict] = []
        for date in DATES + BAD_DATES:
            if rng.random() < 0.25:
                continue
            if last_snapshot and rng.random() < 0.25:
                key = raw_row(index, date)["object_key"]
                last_snapshot = [
                    {**row, "dt_particao": date, "object_key": key}
                    for row in last_snapshot
                ]
            else:
                last_snapshot = _generate_file_rows(
                    rng, index, date, upload_id=rng.randrange(100)
                )
            rows += last_snapshot
    rows += [raw_row("NO_TICKERS", date, None) for date in DATES[:2]]
    rows += [raw_row("NO_CLASS", "20250429", tipo=None)]
    # Weight totals that differ from 100 by exactly the tolerance for two holdings, and by just over it.
    for index, weight in {"ON_BOUND": 50.001, "PAST_BOUND": 50.002}.items():
        rows += [
            raw_row(index, "20250731", "T01", part_percent=50.0),
            raw_row(index, "20250731", part_percent=weight),
        ]
    return rows


def _generate_reuploads(rng: random.Random, raw_rows: list[dict]) -> list[dict]:
    rows = []
    for index in [*INDICES[:4], "NEW"]:
        for date in ["20250530", "20250731", "20250230", "20250915"]:
            for upload_id in rng.sample(range(200), rng.randrange(3)):
                rows += _generate_file_rows(rng, index, date, upload_id=upload_id)
    rows += [{**row, "upload_id": 0} for row in raw_rows if row["indice"] == "É"]
    return [
        *rows,
        raw_row("ON_BOUND", "20250731", tipo=None),
        raw_row("NO_CLASS", "20250429"),
    ]


def _generate_refined_history(rng: random.Random) -> list[dict]:
    return [
        {
            **row,
            "tipo": rng.choice(["ON", "PN"]),
            "qtde_teorica": rng.choice([None, 2**63 - 1]),
            "part_percent": rng.choice([None, 0.1 + 0.2, 1e-7]),
            "dias_desde_pregao": age_days,
        }
        for index in INDICES[:4]
        for date in ["20250414", "20250429", "20250530", "20250230"]
        for age_days in rng.sample([None, -1, 0, 3], rng.randint(1, 3))
        for row in _generate_file_rows(rng, index, date)
    ]


def _generate_downloads(rng: random.Random) -> list[dict]:
    records = [
        "ALFA3;ALFA;ON      NM;4.394.835.131;30,250;",
        '"BETA5";"BETA; ""SUL""";"PNA\tN1";"1.000";"1.5"',
        'GAMA11;N\\NE;UNT;"";"NA";extra;"x;y"',
        " DELT3 ;D\x92OESTE\x85\x0c; ON;n/d;-0,5",
        "NULL;#N/A N/A;ONX;None;+3",
        "CURTO;AÇÚCAR",
        "OMEG34;OMEGA;DRN;1;2,0;",
        ";;;;",
        " ",
        "",
    ]
    contents = [
        b"",
        b"\n",
        b"<html>\n\nbusy</html>",
        composition_file(),
        composition_file("", ""),
    ]
    contents += [
        composition_file(records[0], f"BAD3;B;ON;1;{bad_weight}", "X;X;ON;1;x")
        for bad_weight in ("1.234,5", "1e2", " 1", "1,")
    ]
    contents += [
        b"\xef\xbb\xbf" + composition_file(*records, charset="utf-8"),
        "é".encode()[:1],
        b"\x81\r\r",
        b"\xed\xa0\x80",
    ]
    for _ in range(30):
        content = composition_file(
            *rng.choices(records, k=6), line_end=rng.choice(["\r\n", "\n", "\r"])
        )
        contents.append(
            rng.choice([content, content.rstrip(b"\r\n"), content + b"\r\n"])
        )
    suffixes = [".csv"] * 12 + [".csv.part", ".tmp", ".crdownload", ".TMP"]
    return [
        make_download(
            f"landing/{i}{rng.choice(suffixes)}",
            content,
            rng.choice(INDICES),
            rng.choice(["2025-07-30", "2025-07-31", "2025-08-01"]),
            rng.choice(["01:00", "21:00"]),
        )
        for i, content in enumerate(contents)
    ]


def _generate_listings(rng: random.Random, downloads: list[dict]) -> list[dict]:
    deleted_files = [
        make_download("landing/gone.csv", b"x"),
        make_download("landing/gone.csv.part", b"x"),
    ]
    return [
        {
            **file,
            "size_bytes": file["size_bytes"] + rng.randrange(2),
            "listed_at": utc(f"2025-08-0{day} 12:00"),
        }
        for file in [*downloads[:3], *rng.sample(downloads, 15), *deleted_files]
        for day in rng.choices([1, 2], k=rng.randint(1, 3))
    ]


def _generate_arrival_events(rng: random.Random, keys: list[str]) -> list[dict]:
    def make_body(*object_keys: object) -> str:
        return json.dumps(
            {"Records": [{"s3": {"object": {"key": key}}} for key in object_keys]}
        )

    valid_body = make_body(keys[0])
    bodies = [
        make_body(key.replace("=", rng.choice(["=", "%3D"]))) for key in keys[:20]
    ]
    bodies += [
        make_body(key)
        for key in [
            "raw/.parquet",
            "raw/a%3db+c.parquet",
            "Raw/a.parquet",
            "raw/a.PARQUET",
            "",
            5,
            {},
        ]
    ]
    bodies += [
        make_body("temp/x", keys[21], keys[0]),
        make_body(None, keys[22]),
        make_body(),
        None,
        "",
        "null",
        '{"Event": "Test"}',
    ]
    bodies += [
        valid_body[:-1],
        valid_body + "]",
        valid_body + " x",
        valid_body + valid_body,
        f"[{valid_body}]",
        valid_body.replace('"', "'"),
        f" {valid_body}\n",
    ]
    bodies += [
        '{"Records": [7, {"s3": {"object": {"key": "raw\\/second.parquet"}}}]}',
        '{"Records": {"s3": 1}}',
    ]
    # Five-minute steps with a microsecond of jitter put many gaps at, or just either side of, the ten-minute threshold.
    return [
        {
            "event_id": rng.choice([i, i, 0]),
            "received_at": utc("2025-07-31 23:00")
            + dt.timedelta(
                minutes=5 * rng.randrange(40), microseconds=rng.randrange(2)
            ),
            "body": body,
        }
        for i, body in enumerate(bodies)
        for _ in range(rng.randint(1, 6))
    ]


def _generate_lake_objects(rng: random.Random, keys: list[str]) -> list[dict]:
    file_names = [
        "a.parquet",
        "b.parquet",
        "_c.parquet",
        ".d.parquet",
        "e.csv",
        "deep/f.parquet",
        "_tmp/g.parquet",
    ]
    nonstandard_keys = [
        "raw/x.parquet",
        "raw/dt_particao=1/dt_particao=20250801/dt_particao=x/y.parquet",
        "raw/old_dt_particao=20250801/dt_particao=20250802.parquet",
        "backup/raw/dt_particao=20250801/x.parquet",
        "refined/dt_particao=/codigo=T01/a.parquet",
        "refined/tipo=ON/a.parquet",
    ]
    refined_keys = [
        f"refined/dt_particao={date}/codigo={ticker}/{file_name}"
        for date in ["20250731", "20250230", "latest"]
        for ticker in ["T01", "t01", "T01 ", "A%2FB=3"]
        for file_name in rng.sample(file_names, 4)
    ]
    sizes = [0, 1, 1, 900, 65_535, 65_536, 2**40]
    return [
        {
            "object_key": key,
            "size_bytes": rng.choice(sizes),
            "modified_at": utc("2025-08-01 00:00"),
        }
        for key in [*keys[5:], *nonstandard_keys, *refined_keys]
    ]


def _generate_catalog_partitions() -> list[dict]:
    return [
        {
            "folder": f"{prefix}{date}/{ticker}/",
            "dt_particao": date,
            "codigo": ticker,
            "registered_at": utc("2025-08-01 00:00"),
        }
        for date in ["20250731", "20250414"]
        for ticker in ["T01", "T02", "A%2FB=3"]
        for prefix in ["refined/", "moved/"]
    ]
