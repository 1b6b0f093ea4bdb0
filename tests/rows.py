"""Test data builders. All incidents, locations and notes in the tests are synthetic."""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from blotter.spec import CleaningSpec
from blotter.vocabulary import (
    DIMENSIONS,
    INCIDENT_COLUMNS,
    INCIDENT_HEADERS,
    MEASURES,
    MONTH_NAMES,
)

CLEANING_SPEC = CleaningSpec(as_of_year=2025)

RAW_ARROW_SCHEMA = pa.schema([(name, pa.string()) for name in INCIDENT_COLUMNS])
FEED_ARROW_SCHEMA = pa.schema(
    [
        ("report_id", pa.int64()),
        ("received_at", pa.timestamp("us", "UTC")),
        *RAW_ARROW_SCHEMA,
    ]
)
FACT_ARROW_SCHEMA = pa.schema(
    [(name, pa.int32() if name == "event_year" else pa.string()) for name in DIMENSIONS]
    + [(name, pa.int64()) for name in MEASURES]
)
ARCHIVE_ARROW_SCHEMA = pa.schema(
    [(name, pa.string()) for name in ("neighborhood", "jurisdiction", "offense")]
    + [
        ("event_year", pa.int32()),
        ("month_name", pa.string()),
        ("attempted", pa.int32()),
    ]
)
LINES_ARROW_SCHEMA = pa.schema(
    [("file_name", pa.string()), ("line_no", pa.int64()), ("line", pa.string())]
)

LANDING_HEADER = ";".join(INCIDENT_HEADERS)

# E01 to E08 are valid and cover all time band boundaries, both year bounds and both spellings of September.
# E09 to E18 each fail one validation rule, and E19 fails two.
SMALL_LANDING_FILE = """\
ID_EVENTO;DELITO;AÑO;MES;DIA_SEMANA;HORA;DEPTO;JURISDICCION;BARRIO_MONTEVIDEO;TENTATIVA;VICT_RAP;VICT_HUR
E01;HURTO;2023;ENERO;LUNES;0;MONTEVIDEO;J1;CENTRO;NO;N/A;CASA
E01;HURTO;2023;ENERO;LUNES;0;MONTEVIDEO;J1;CENTRO;NO;N/A;CASA
E02; hurto ;2023;enero;lunes;5;Montevideo;J1;centro;sí;;casa
E03;HURTO;2023;FEBRERO;SIN DATO;6;MONTEVIDEO;J1;CENTRO;;;CASA
E04;rapiña;2023;SETIEMBRE;MARTES;11;MONTEVIDEO;J2;CORDÓN;1;PERSONA;
E05;RAPIÑA;2023;SEPTIEMBRE;MARTES;12;MONTEVIDEO;J2;CORDÓN;QUIZAS;PERSONA;
E06;"LESIONES; LEVES";2025;ENERO;JUEVES;17;MONTEVIDEO;J3;PRADO;false;;
E07;HURTO;2005;MARZO;VIERNES;18;MONTEVIDEO;J3;PRADO;N;;AUTO
E08;HURTO;2024;ABRIL;SABADO;23;CANELONES;J9;COSTA;S;;AUTO
E09; sin dato ;2024;MAYO;LUNES;9;MONTEVIDEO;J1;CENTRO;NO;;
E10;HURTO;NA;MAYO;LUNES;9;MONTEVIDEO;J1;CENTRO;NO;;
E11;HURTO;2024;none;LUNES;9;MONTEVIDEO;J1;CENTRO;NO;;
E12;HURTO;2024;MAYO;LUNES;9;SALTO;J1;SIN DATOS;NO;;
E13;HURTO;2024;MAYO;LUNES;9;MONTEVIDEO;NULL;CENTRO;NO;;
E14;HURTO;2004;MAYO;LUNES;9;MONTEVIDEO;J1;CENTRO;NO;;
E15;HURTO;2026;MAYO;LUNES;9;MONTEVIDEO;J1;CENTRO;NO;;
E16;HURTO;2024;ENE;LUNES;9;MONTEVIDEO;J1;CENTRO;NO;;
E17;HURTO;2024;MAYO;LUNES;24;MONTEVIDEO;J1;CENTRO;NO;;
E18;HURTO;2024;MAYO;LUNES;SIN DATO;MONTEVIDEO;J1;CENTRO;NO;;
E19;;2024;MAYO;LUNES;-1;MONTEVIDEO;J1;CENTRO;NO;;
"""


def create_df(spark: SparkSession, rows: list[dict], schema: pa.Schema) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def store(path: Path, rows: list[dict], schema: pa.Schema) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_files(folder: Path, files: dict[str, str]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, text in files.items():
        (folder / name).parent.mkdir(exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_single_row(df: DataFrame) -> dict:
    (row,) = collect_dicts(df)
    return row


def make_incident(event_id: str | None = "E1", **overrides) -> dict:
    """Build a valid raw incident row, with optional column overrides."""
    defaults = (
        "HURTO",
        "2024",
        "MAYO",
        "LUNES",
        "9",
        "MONTEVIDEO",
        "J1",
        "CENTRO",
        "NO",
        None,
        None,
        None,
    )
    return {**dict(zip(INCIDENT_COLUMNS, (event_id, *defaults))), **overrides}


def timestamp_at_day(day: float) -> datetime:
    """Return the timestamp ``day`` days after 2025-01-01 00:00 UTC."""
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(days=day)


def report(
    report_id: int, day: float, event_id: str | None = "E1", **overrides
) -> dict:
    """Build a valid feed row, with optional column overrides."""
    return {
        "report_id": report_id,
        "received_at": timestamp_at_day(day),
        **make_incident(event_id, **overrides),
    }


def make_fact_row(completed: int = 1, attempted: int = 0, **overrides) -> dict:
    """Build a fact row for Montevideo, with optional column overrides."""
    defaults = (
        "CENTRO",
        "MAYO",
        2024,
        "HURTO",
        "J1",
        "LUNES",
        "MAÑANA",
        "MONTEVIDEO",
        None,
        None,
    )
    counts = dict(zip(MEASURES, (attempted, completed, attempted + completed)))
    return {**dict(zip(DIMENSIONS, defaults)), **counts, **overrides}


# Values for generating dirty data. Each column has common values, then edge cases that are sampled less often.
_MISSING_VALUES = [
    None,
    "",
    " ",
    "SIN DATO",
    " sin datos ",
    "n/a",
    "NA",
    "null",
    "None",
]
_BOILERPLATE_NOTE = "se recibe la denuncia en el mostrador y queda pendiente"
_SAMPLE_VALUES_BY_COLUMN = {
    "offense": (
        ["HURTO", "RAPIÑA", "DAÑOS"],
        [" hurto ", "rapiña", "HURTO\t", 'A "B", C; D', "\U0001f6a8", "\uffee"],
    ),
    "event_year": (
        ["2005", "2024", "2025"],
        [
            "2004",
            "2026",
            " 2024 ",
            "02024",
            "+2024",
            "2.024",
            "2024\n",
            "\uff12\uff10\uff12\uff14",
        ],
    ),
    "month_name": (
        ["ENERO", "SETIEMBRE", "SEPTIEMBRE"],
        [" mayo", "ENE", "13", "ENERO\u00a0"],
    ),
    "weekday_name": (["LUNES", "MARTES"], ["miércoles", "LUNES\t"]),
    "event_hour": (
        ["0", "11", "23"],
        ["5", "06", " 18 ", "24", "-1", "-0", "7.5", "99999999999", "000000000012"],
    ),
    "department": (["MONTEVIDEO"], ["montevideo ", "SALTO", "MONTEVIDEO\t"]),
    "jurisdiction": (["J1", "J2"], ["j1", "J3"]),
    "neighborhood": (
        ["CENTRO", "CORDÓN", "PRADO"],
        ["centro", "CORDO\u0301N", "CENTOR"],
    ),
    "attempted": (["NO", "SI"], ["sí", " s", "1", "true", "0", "n", "QUIZAS"]),
    "robbery_victim": ([None, "PERSONA"], ["persona"]),
    "theft_victim": ([None, "CASA"], ["auto "]),
    "note": (
        [None, _BOILERPLATE_NOTE],
        ["corta", _BOILERPLATE_NOTE + " ", "ñ" * 3000, "ñ" * 2999 + "n", "dos\nlíneas"],
    ),
}


def make_dirty_incident(rng: random.Random, ids: int) -> dict:
    """Generate a raw row with an ID from a pool of size ``ids``. Any value, including the ID, may be dirty or missing."""

    def sample_value(common_values: list, dirty_values: list):
        return rng.choice(
            rng.choices(
                [common_values, dirty_values, _MISSING_VALUES], weights=[85, 11, 4]
            )[0]
        )

    id_number = rng.randrange(ids)
    return {
        "event_id": sample_value([f"E{id_number}"], [f"e{id_number}", "E0", "E0 "]),
        **{k: sample_value(*v) for k, v in _SAMPLE_VALUES_BY_COLUMN.items()},
    }


def add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows_with_duplicates = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows_with_duplicates)
    return rows_with_duplicates


def make_dirty_incidents(count: int, seed: int = 1) -> list[dict]:
    rng = random.Random(seed)
    return add_duplicates(
        rng,
        [make_dirty_incident(rng, count) for _ in range(count)]
        + [dict.fromkeys(INCIDENT_COLUMNS)],
    )


def make_dirty_reports(
    count: int, ids: int, days: int = 70, seed: int = 2
) -> list[dict]:
    """Generate out-of-order reports with many tied timestamps (some at midnight) and duplicate deliveries."""
    rng = random.Random(seed)
    report_ids = rng.sample(range(-count, count * 10), count)
    rows = [
        {
            "report_id": report_id,
            "received_at": timestamp_at_day(rng.randrange(days * 2) / 2),
            **make_dirty_incident(rng, ids),
        }
        for report_id in report_ids
    ]
    return add_duplicates(rng, rows)


def make_dirty_facts(count: int, seed: int = 3) -> list[dict]:
    """Generate fact rows with zero counts, ties, gaps, unknown months, out-of-range years and null dimensions."""
    rng = random.Random(seed)
    rows = [
        make_fact_row(
            completed=rng.choice([0, 0, 1, 1, 2, 40]),
            attempted=rng.choice([0, 0, 0, 1]),
            neighborhood=rng.choice(
                ["CENTRO"] * 8 + ["centro", "", "Ñ", 'A, "B"', *"BCDEFGHIJK"]
            ),
            month_name=rng.choice([*MONTH_NAMES, "enero", "ENE"]),
            event_year=rng.choice(
                [2020, 2021, 2023, 2024] * 9 + [0, 1, 1500, 2004, 2026, 9999, 10000, -5]
            ),
            offense=rng.choice(["HURTO"] * 8 + list("ABCDEFGHIJKL")),
            jurisdiction=rng.choice(["J1", "J2"]),
            weekday_name=rng.choice(["LUNES", "MARTES", "DESCONOCIDO", None]),
            time_band=rng.choice(["TARDE", "NOCHE", "MAÑANA", None]),
            department=rng.choice(
                ["MONTEVIDEO"] * 9 + [None, "SALTO", "Montevideo", "MONTEVIDEO "]
            ),
            robbery_victim=rng.choice([None, None, "PERSONA", ""]),
            theft_victim=rng.choice([None, "CASA", " AUTO\n"]),
        )
        for _ in range(count)
    ]
    zero_count_row = make_fact_row(
        completed=0, neighborhood="CERO", offense="CERO", event_year=2022
    )
    return add_duplicates(
        rng, [*rows, zero_count_row, {**zero_count_row, "department": "RIVERA"}]
    )


def make_dirty_archive(count: int, seed: int = 4) -> list[dict]:
    rng = random.Random(seed)
    years = [2005, 2010, 2010, 2004, -2010, None]
    flags = [0, 1, -1, 2, None]
    return [
        {**row, "event_year": rng.choice(years), "attempted": rng.choice(flags)}
        for row in make_dirty_incidents(count, seed)
    ]


DIRTY_LANDING_FILES = {
    "plain.csv": [
        LANDING_HEADER,
        "E1;HURTO;2024;MAYO;LUNES;9;MONTEVIDEO;J1;CENTRO;NO;;;",
        "",
        "   ",
        LANDING_HEADER,
    ],
    "quoted 100%+.csv": [
        '\ufeff"DELITO"; "AÑO" ;" HORA ";NRO.LOTE;"ID_EVENTO"',
        '"A;B";"2024";"";1.5;"dijo \\"alto\\"; y se fue"',
        " padded ;+7;2147483648;.5e-3;a\\b;surplus",
        "short",
        ";;;;",
    ],
    "types[1].csv": [
        "A;B;C;D;",
        "true;1;9223372036854775808; 1;x",
        "FALSE;-2147483648;1;2;",
        "True;;1.;3;",
    ],
    "header-only.csv": [LANDING_HEADER],
    "late-header.csv": ["", " " * 150, "MES;HORA", ""],
    "only-blanks.csv": ["  ", ""],
}


def make_line_rows(files: dict[str, list[str]], first_line_no: int = 1) -> list[dict]:
    return [
        {"file_name": name, "line_no": line_no, "line": line}
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=first_line_no)
    ]


def store_odd_tables(folder: Path) -> str:
    store(folder / "incidents.parquet", make_dirty_incidents(900), RAW_ARROW_SCHEMA)
    store(
        folder / "incident_feed.parquet",
        make_dirty_reports(600, ids=1200),
        FEED_ARROW_SCHEMA,
    )
    store(folder / "incident_counts.parquet", make_dirty_facts(1500), FACT_ARROW_SCHEMA)
    store(
        folder / "archive_incidents.parquet",
        make_dirty_archive(300),
        ARCHIVE_ARROW_SCHEMA,
    )
    store(
        folder / "landing_lines.parquet",
        make_line_rows(DIRTY_LANDING_FILES, first_line_no=7)[::-1],
        LINES_ARROW_SCHEMA,
    )
    return str(folder)


def store_empty_tables(folder: Path) -> str:
    schemas = {
        "incidents": RAW_ARROW_SCHEMA,
        "incident_feed": FEED_ARROW_SCHEMA,
        "incident_counts": FACT_ARROW_SCHEMA,
        "archive_incidents": ARCHIVE_ARROW_SCHEMA,
    }
    for name, schema in {
        **schemas,
        "landing_lines": LINES_ARROW_SCHEMA,
        "export_lines": LINES_ARROW_SCHEMA,
    }.items():
        store(folder / f"{name}.parquet", [], schema)
    return str(folder)
