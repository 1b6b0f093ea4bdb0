"""Tests for reading landing and export directories and writing CSV files."""

import csv
import gzip
import json
import random
import re
from itertools import combinations_with_replacement
from pathlib import Path

import pytest
from hypothesis import HealthCheck, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from blotter.functions.fields import parse_header
from blotter.operators import column_types
from blotter.operators.file_checks import audit_files, infer_column_types
from blotter.plans import analysis, inspection, stages
from blotter.plans.gate import GatedRawTable
from blotter.sources import delimited, exports
from blotter.sources.landing import discover_landing_files, read_landing_rows
from blotter.sources.snapshots import SnapshotTable
from blotter.vocabulary import FACT_HEADERS, INCIDENT_HEADERS
from tests.comparison import collect_sorted_rows
from tests.plain_python import to_multiset
from tests.rows import (
    FACT_ARROW_SCHEMA,
    LANDING_HEADER,
    LINES_ARROW_SCHEMA,
    DIRTY_LANDING_FILES,
    RAW_ARROW_SCHEMA,
    CLEANING_SPEC,
    collect_dicts,
    make_fact_row,
    create_df,
    make_incident,
    make_line_rows,
    collect_single_row,
    write_files,
)

DIRTY_FILE_CONTENTS = {
    name: "\n".join(lines) + "\n" for name, lines in DIRTY_LANDING_FILES.items()
}


def write_and_read_landing_files(
    spark, landing_dir: Path, files: dict[str, str], **options
):
    return read_landing_rows(
        discover_landing_files(spark, write_files(landing_dir, files)), **options
    )


def test_each_file_is_mapped_by_its_own_header(spark, tmp_path):
    df = write_and_read_landing_files(spark, tmp_path, DIRTY_FILE_CONTENTS).filter(
        "file_name = 'quoted 100%+.csv'"
    )
    assert to_multiset(
        collect_dicts(df),
        ["offense", "event_year", "event_hour", "NRO.LOTE", "event_id", "note"],
    ) == {
        ("A;B", "2024", None, "1.5", 'dijo "alto"; y se fue', None): 1,
        (" padded ", "+7", "2147483648", ".5e-3", "a\\b", None): 1,
        ("short", None, None, None, None, None): 1,
        (None, None, None, None, None, None): 1,
    }


def test_skips_blank_lines_and_reads_repeated_header_as_data(spark, tmp_path):
    rows = collect_dicts(
        write_and_read_landing_files(spark, tmp_path, DIRTY_FILE_CONTENTS)
    )
    assert sorted(
        row["event_id"] for row in rows if row["file_name"] == "plain.csv"
    ) == ["E1", "ID_EVENTO"]
    assert sum(row["file_name"] == "types[1].csv" for row in rows) == 3


def test_large_file_is_split_across_partitions_without_losing_rows(
    spark, tmp_path, settings
):
    settings(files_maxPartitionBytes="4096")
    content = "\ufeffHORA;ID_EVENTO\r\n" + "".join(f"7;E{i}\r\n" for i in range(5000))
    df = write_and_read_landing_files(spark, tmp_path, {"big.csv": content})
    assert df.rdd.getNumPartitions() > 5
    assert to_multiset(collect_dicts(df), ["event_id", "event_hour"]) == {
        (f"E{i}", "7"): 1 for i in range(5000)
    }


def test_reads_part_directories_and_compressed_files_as_landing_files(spark, tmp_path):
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"ID_EVENTO\nE3\n"))
    files = {
        "big.csv/a": "ID_EVENTO\nE1\n",
        "big.csv/b": "ID_EVENTO\nE2\n",
        "big.csv/_SUCCESS": "",
        "empty.csv": "",
    }
    df = write_and_read_landing_files(spark, tmp_path, files, pad_columns=False)
    assert collect_sorted_rows(df) == [
        ("big.csv", "E1"),
        ("big.csv", "E2"),
        ("packed.csv.gz", "E3"),
    ]


def test_extra_columns_with_reserved_names_are_prefixed(spark, tmp_path):
    row = collect_single_row(
        write_and_read_landing_files(
            spark, tmp_path, {"a.csv": "DELITO;Offense;file_name\nHURTO;other;mine\n"}
        )
    )
    assert (row["offense"], row["source_Offense"], row["source_file_name"]) == (
        "HURTO",
        "other",
        "mine",
    )


def test_normalized_header_collision_raises_and_preserves_raw_table(spark, tmp_path):
    landing_dir = write_files(tmp_path / "landing", {"a.csv": "MES\nMAYO\n"})
    raw_dir = str(tmp_path / "raw")
    assert stages.ingest(spark, landing_dir, raw_dir) == 1
    write_files(tmp_path / "landing", {"b.csv": 'MES; "MES"\nMAYO;JUNIO\n'})
    with pytest.raises(ValueError, match="collide"):
        stages.ingest(spark, landing_dir, raw_dir)
    assert spark.read.parquet(raw_dir).count() == 1


def test_missing_landing_directory_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        stages.ingest(spark, str(tmp_path / "typo"), str(tmp_path / "raw"))


def test_reads_single_file_with_inferred_schema(spark, tmp_path):
    input_dir = write_files(
        tmp_path, {"a.csv": '\ufeff"AÑO"; HORA ;a.b\n2024;7;x\n2025;SIN DATO;y\n'}
    )
    typed_df = delimited.normalize_headers(
        delimited.read_csv_folder(spark, input_dir), INCIDENT_HEADERS
    )
    assert typed_df.dtypes == [
        ("event_year", "int"),
        ("event_hour", "string"),
        ("a.b", "string"),
    ]


def test_directory_checks_match_checks_on_lines_dataframe(spark, tmp_path, settings):
    settings(files_maxPartitionBytes="64")
    landing_dir = write_files(tmp_path, DIRTY_FILE_CONTENTS)
    lines_df = create_df(spark, make_line_rows(DIRTY_LANDING_FILES), LINES_ARROW_SCHEMA)
    assert collect_sorted_rows(
        inspection.audit_landing(spark, landing_dir)
    ) == collect_sorted_rows(audit_files(lines_df))
    assert collect_sorted_rows(
        inspection.infer_landing_types(spark, landing_dir)
    ) == collect_sorted_rows(infer_column_types(lines_df))


def test_audit_and_type_inference_handle_schema_drift(spark):
    lines_df = create_df(
        spark, make_line_rows(DIRTY_LANDING_FILES), LINES_ARROW_SCHEMA
    ).filter("file_name LIKE 'quoted%'")
    audit = collect_single_row(audit_files(lines_df))
    assert (audit["has_bom"], audit["unknown_headers"]) == (True, "NRO.LOTE")
    assert (audit["data_lines"], audit["short_lines"], audit["long_lines"]) == (4, 1, 1)
    types = {
        row["header_name"]: row["inferred_type"]
        for row in collect_dicts(infer_column_types(lines_df))
    }
    assert types == {
        "DELITO": "string",
        "AÑO": "int",
        "HORA": "bigint",
        "NRO.LOTE": "double",
        "ID_EVENTO": "string",
    }


special_char_text = st.none() | st.text(
    st.sampled_from(list('aÑ,;"\\# \t\n\r \ufeff\U0001f6a8')), max_size=6
)


@given(
    st.lists(
        st.tuples(special_char_text, special_char_text, special_char_text),
        min_size=20,
        max_size=60,
    )
)
@hypothesis_settings(
    max_examples=12,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
def test_export_round_trips_special_characters_and_overwrites_previous_export(
    spark, tmp_path, text_rows
):
    columns = ("neighborhood", "offense", "theft_victim")
    fact_df = create_df(
        spark,
        [make_fact_row(**dict(zip(columns, values))) for values in text_rows],
        FACT_ARROW_SCHEMA,
    )
    assert exports.write_export(fact_df, str(tmp_path / "export")) == len(text_rows)
    expected = [
        make_fact_row(**{name: value or None for name, value in zip(columns, values)})
        for values in text_rows
    ]
    assert to_multiset(
        collect_dicts(
            exports.read_export(spark, str(tmp_path / "export"), fact_df.schema)
        )
    ) == to_multiset(expected)


def test_exported_files_are_readable_by_standard_csv_reader(spark, tmp_path):
    fact_df = create_df(
        spark, [make_fact_row(offense='ESTAFA "X", Y')] * 6, FACT_ARROW_SCHEMA
    ).repartition(3)
    exports.write_export(fact_df, str(tmp_path / "export"))
    files = [
        list(csv.reader(path.open(encoding="utf-8")))
        for path in (tmp_path / "export").glob("*.csv")
    ]
    assert len(files) == 3 and all(header == list(FACT_HEADERS) for header, *_ in files)
    assert [row[3] for _, *rows in files for row in rows] == ['ESTAFA "X", Y'] * 6


def test_load_export_aligns_columns_by_name_and_ignores_temp_files(spark, tmp_path):
    files = {
        "a.csv": (
            "DEPTO,DELITO,Cantidad_Crimenes\nMONTEVIDEO, A ,2,surplus\n\nMONTEVIDEO,B,1.5\nMONTEVIDEO\nSALTO,C,1\n"
        ),
        "b.csv": "Cantidad_Crimenes,DELITO\n5,NO DEPARTMENT\n",
        "c.csv.tmp": "DEPTO,DELITO,Cantidad_Crimenes\nMONTEVIDEO,LEFTOVER,9\n",
    }
    loaded = analysis.load_export(spark, write_files(tmp_path, files))
    assert collect_sorted_rows(loaded.fact.select("offense", "incident_count")) == [
        (" A ", 2),
        ("B", None),
        (None, None),
    ]
    assert (
        loaded.file_count,
        loaded.column_count,
        loaded.rows_before,
        loaded.rows_after,
    ) == (2, 3, 5, 3)


@pytest.mark.parametrize(("other_file", "kept"), [("", 1), ("DEPTO\n", 0)])
def test_rows_without_department_are_kept_only_if_no_file_has_the_column(
    spark, tmp_path, other_file, kept
):
    export_dir = write_files(
        tmp_path, {"a.csv": "DELITO\nHURTO\n", "b.csv": other_file}
    )
    assert analysis.load_export(spark, export_dir).fact.count() == kept


def test_missing_export_directory_yields_empty_table_and_no_output(spark, tmp_path):
    assert analysis.load_export(spark, str(tmp_path / "absent")).fact.isEmpty()
    assert (
        analysis.analyze(spark, str(tmp_path / "absent"), str(tmp_path / "output"))
        == {}
    )
    assert not (tmp_path / "output").exists()


def test_analysis_skips_outputs_that_require_missing_columns(spark, tmp_path):
    export_dir = write_files(
        tmp_path / "export",
        {"a.csv": "DELITO,Cantidad_Crimenes\nHURTO,2\nHURTO,\n,4\n"},
    )
    results = analysis.analyze(spark, export_dir, str(tmp_path / "output"))
    assert results["executive_summary"] == {"incident_count": 6, "fact_rows": 3}
    assert set(results) == {
        "executive_summary",
        "leading_offense",
        "offense_concentration",
    }
    assert [
        path.name for path in (tmp_path / "output/reports").iterdir() if path.is_dir()
    ] == ["offenses"]
    assert json.loads((tmp_path / "output/reports/_reports.json").read_text()) == {
        "current": ["offenses"]
    }
    charts_df = analysis.read_charts(spark, str(tmp_path / "output/charts"))
    assert collect_sorted_rows(charts_df) == [("offenses", "HURTO", "incidents", 2)]


def test_no_reports_are_written_without_incident_count_column(spark, tmp_path):
    export_dir = write_files(
        tmp_path / "export", {"a.csv": "DELITO,BARRIO_MONTEVIDEO\nHURTO,CENTRO\n"}
    )
    assert (
        analysis.export_reports(
            analysis.load_export(spark, export_dir).fact, str(tmp_path / "reports")
        )
        == {}
    )


def test_ingested_row_counts_match_audit(spark, tmp_path, settings):
    settings(files_maxPartitionBytes="64")
    files = {
        **DIRTY_FILE_CONTENTS,
        "tabs.csv": "DELITO;MES\n\t\nHURTO\n  \n" + " \t\n" * 40,
    }
    rows = collect_dicts(write_and_read_landing_files(spark, tmp_path, files))
    audit = collect_dicts(inspection.audit_landing(spark, str(tmp_path)))
    data_line_counts = {
        (row["file_name"],): row["data_lines"] for row in audit if row["data_lines"]
    }
    assert to_multiset(rows, ["file_name"]) == data_line_counts
    tab_rows = [row for row in rows if row["file_name"] == "tabs.csv"]
    assert to_multiset(tab_rows, ["offense", "month_name"]) == {
        ("\t", None): 1,
        ("HURTO", None): 1,
        (" \t", None): 40,
    }


def test_headers_that_differ_only_in_case_are_different_columns(spark, tmp_path):
    df = write_and_read_landing_files(
        spark,
        tmp_path,
        {"a.csv": "ID_EVENTO;DELITO;delito;Lote\nE1;A;b;c\n", "b.csv": "LOTE\nd\n"},
    )
    expected = [("A", "b", None, "c"), (None, None, "d", None)]
    assert (
        collect_sorted_rows(df.select("offense", "delito", "LOTE", "Lote_2"))
        == expected
    )


def test_unquoted_backslash_in_header_is_literal(spark, tmp_path):
    row = collect_single_row(
        write_and_read_landing_files(
            spark, tmp_path, {"a.csv": "RUTA\\;DELITO;MES\nC:\\;HURTO;MAYO\n"}
        )
    )
    assert (row["RUTA\\"], row["offense"], row["month_name"]) == (
        "C:\\",
        "HURTO",
        "MAYO",
    )


def test_loader_and_audit_parse_headers_identically(spark):
    rng = random.Random(3)
    headers = [
        "".join(rng.choices('aÑ;;""\\ \t\ufeff', k=rng.randrange(12)))
        for _ in range(3000)
    ]
    lines_df = spark.createDataFrame([(header,) for header in headers], "line string")
    audit_names = dict(lines_df.select("line", parse_header(lines_df.line)).collect())
    assert {
        header: delimited.SEMICOLON_SEPARATED.names(header) for header in headers
    } == audit_names


def test_very_long_export_column_name_is_ignored_as_unknown(spark, tmp_path):
    export_dir = write_files(tmp_path, {"a.csv": "x" * 200_000 + ",DELITO\n1,HURTO\n"})
    assert collect_sorted_rows(analysis.load_export(spark, export_dir).fact) == [
        ("HURTO",)
    ]


def test_load_export_tolerates_duplicate_columns_and_uses_the_first(spark, tmp_path):
    export_dir = write_files(
        tmp_path, {"a.csv": "Lote,LOTE,Lote,DELITO\n1,2,3,HURTO\n"}
    )
    assert collect_sorted_rows(analysis.load_export(spark, export_dir).fact) == [
        ("HURTO",)
    ]
    write_files(tmp_path, {"b.csv": "DELITO,DELITO\nFIRST,SECOND\n,SECOND\n"})
    assert collect_sorted_rows(analysis.load_export(spark, export_dir).fact) == [
        ("FIRST",),
        ("HURTO",),
        (None,),
    ]


@pytest.mark.parametrize(
    ("split_bytes", "most_collected"), [("16", 1000), ("16", 3), ("1m", 1000)]
)
def test_header_is_first_non_blank_line_regardless_of_split_size(
    spark, tmp_path, settings, monkeypatch, split_bytes, most_collected
):
    settings(files_maxPartitionBytes=split_bytes)
    monkeypatch.setattr(delimited, "_MOST_SPLITS_TO_COLLECT", most_collected)
    files = {
        "late.csv": "\n  \n" * 20 + "MES\n\nMAYO\nMES\n",
        "tab.csv": "\t\nMES\n",
        "blank.csv": " \n\n",
    }
    df = write_and_read_landing_files(spark, tmp_path, files, pad_columns=False)
    assert collect_sorted_rows(df) == [
        ("late.csv", "MAYO"),
        ("late.csv", "MES"),
        ("tab.csv", None),
    ]


@pytest.mark.parametrize("files", [DIRTY_FILE_CONTENTS, {"blank.csv": "\n"}])
def test_large_directory_metadata_is_materialized_and_matches_collected_metadata(
    spark, tmp_path, monkeypatch, files
):
    collected = discover_landing_files(spark, write_files(tmp_path, files))
    monkeypatch.setattr(delimited, "_MOST_SPLITS_TO_COLLECT", 0)
    materialized = discover_landing_files(spark, str(tmp_path))
    assert materialized.files.inputFiles() and (
        collected.headers,
        collected.count,
        collected.n_bytes,
    ) == (materialized.headers, materialized.count, materialized.n_bytes)
    assert collect_sorted_rows(read_landing_rows(collected)) == collect_sorted_rows(
        read_landing_rows(materialized)
    )


def test_first_lines_are_not_collected_for_file_with_many_splits(
    spark, tmp_path, settings, monkeypatch
):
    landing_dir = write_files(tmp_path, {"long.csv": "MES\n" + "MAYO\n" * 40})
    monkeypatch.setattr(delimited, "_MOST_SPLITS_TO_COLLECT", 3)
    assert not discover_landing_files(spark, landing_dir).files.inputFiles()
    settings(files_maxPartitionBytes="16")
    landing_files = discover_landing_files(spark, landing_dir)
    assert landing_files.files.inputFiles() and (
        landing_files.headers,
        landing_files.count,
        landing_files.n_bytes,
    ) == (["MES"], 1, 204)


def test_header_discovery_reads_only_start_of_file(spark, tmp_path):
    # Deliberately truncate the file so that reading it to the end fails.
    compressed = gzip.compress(
        b"ID_EVENTO\n" + random.Random(1).randbytes(2_000_000).hex("\n", 8).encode()
    )
    (tmp_path / "cut.csv.gz").write_bytes(compressed[:-1000])
    landing_files = discover_landing_files(spark, str(tmp_path))
    assert landing_files.headers == ["ID_EVENTO"]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_landing_rows(landing_files).count()


def test_small_files_share_partitions_and_headers_stay_excluded_after_config_change(
    spark, tmp_path, settings
):
    open_cost = spark.conf.get("spark.sql.files.openCostInBytes")
    df = write_and_read_landing_files(
        spark, tmp_path, {f"{i}.csv": f"ID_EVENTO\nE{i}\n" for i in range(100)}
    )
    assert spark.conf.get("spark.sql.files.openCostInBytes") == open_cost
    settings(files_openCostInBytes="0", files_maxPartitionBytes="1g")
    assert df.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
    assert to_multiset(collect_dicts(df), ["event_id"]) == {
        (f"E{i}",): 1 for i in range(100)
    }


@pytest.mark.parametrize(("sep", "escape"), [(",", '"'), (";", "\\"), ("|", "^")])
def test_round_trips_spark_csv_writer_output(spark, tmp_path, sep, escape):
    rng = random.Random(2)
    dialect = delimited.Dialect(sep, escape)
    values = [
        "".join(rng.choices('aÑ,;|^"\\# \t\uffff', k=rng.randrange(6)))
        for _ in range(3000)
    ]
    rows = [(str(i), *values[i::1000]) for i in range(1000)]
    spark.createDataFrame(rows, list("nabc")).write.options(**dialect.options()).csv(
        str(tmp_path / "parts")
    )
    actual_df = delimited.read_csv_folder(
        spark, str(tmp_path / "parts"), dialect, infer_types=False
    )
    assert collect_sorted_rows(actual_df) == sorted(
        tuple(value or None for value in row) for row in rows
    )


def test_multiline_option_reads_export_values_with_line_breaks(spark, tmp_path):
    export_dir = write_files(
        tmp_path,
        {
            "a.csv": 'MES,DELITO\nMAYO,"A\nB"\n',
            "b.csv": "DELITO\nC\n",
            "c.tmp": "MES\nX\n",
        },
    )
    assert collect_sorted_rows(
        analysis.load_export(spark, export_dir, multiline=True).fact
    ) == [("MAYO", "A\nB"), (None, "C")]


def test_type_inference_uses_single_row_aggregate_and_matches_type_counts(
    spark, capsys
):
    values = [
        "7",
        "+07",
        "-2147483649",
        "9" * 19,
        "1.",
        ".5e-3",
        "1e",
        "tRUE",
        "f",
        " 1",
        "-",
        "NaN",
        None,
    ]
    pairs = list(combinations_with_replacement(values, 2))
    wide_df = spark.createDataFrame(
        list(zip(*pairs)), ", ".join(f"c{i} string" for i in range(len(pairs)))
    )
    long_df = spark.createDataFrame(
        [(i, value) for i, pair in enumerate(pairs) for value in pair],
        "no int, text string",
    )
    expected_df = (
        long_df.groupBy("no")
        .agg(*column_types.type_counts(long_df.text))
        .select("no", column_types.narrowest_type())
    )
    types_df = column_types.inferred_types(wide_df)
    assert list(collect_single_row(types_df).values()) == [
        dtype for _, dtype in collect_sorted_rows(expected_df)
    ]
    types_df.explain()
    assert "Generate" not in capsys.readouterr().out


def test_files_with_different_schemas_are_parsed_in_one_scan(spark, tmp_path, capsys):
    files = {f"{i}.csv": f"X{i};MES\n{i};MAYO\n" for i in range(40)}
    df = write_and_read_landing_files(spark, tmp_path, files)
    df.explain()
    assert len(re.findall("FileScan (csv|text)", capsys.readouterr().out)) == 1
    assert all(
        row[f"X{row['file_name'][:-4]}"] == row["file_name"][:-4]
        for row in collect_dicts(df)
    )


def test_types_are_inferred_across_all_files(spark, tmp_path):
    files = {
        "a.csv": "N;T;D;B;E\n7;7;-0.0;true\n07;07;1e1;False\n",
        "b.csv": "T;N;D\n 7;;0\n",
    }
    profile_df = stages.ingest_typed(
        spark, write_files(tmp_path / "landing", files), str(tmp_path / "raw")
    )
    assert collect_sorted_rows(profile_df) == [
        ("B", "boolean", 2, 1, 2, None, None, None, None),
        ("D", "double", 3, 0, 2, 0.0, 10.0, None, None),
        ("E", "string", 0, 3, 0, None, None, None, None),
        ("N", "int", 2, 1, 1, 7.0, 7.0, None, None),
        ("T", "string", 3, 0, 3, None, None, " 7", "7"),
    ]
    assert dict(spark.read.parquet(str(tmp_path / "raw")).dtypes)["N"] == "int"


def test_quality_gate_quarantines_only_above_threshold_and_loads_each_file_once(
    spark, tmp_path
):
    def make_landing_csv(valid_count: int, invalid_count: int) -> str:
        valid_line = ";".join(value or "" for value in make_incident().values())
        return "\n".join(
            [
                LANDING_HEADER,
                *[valid_line] * valid_count,
                *["no more than an id"] * invalid_count,
            ]
        )

    table = GatedRawTable(spark, str(tmp_path / "table"), CLEANING_SPEC)
    table.start(
        create_df(
            spark,
            [make_incident()] * 9 + [make_incident(offense=None)],
            RAW_ARROW_SCHEMA,
        )
    )
    files = {
        "at-limit.csv": make_landing_csv(89, 11),
        "worse.csv": make_landing_csv(88, 12),
        "none.csv": make_landing_csv(0, 0),
    }
    for _ in range(2):
        table.load(write_files(tmp_path / "landing", files))
    table.load(
        write_files(tmp_path / "landing", {"later.csv": make_landing_csv(88, 12)})
    )
    assert collect_sorted_rows(table.report()) == [
        ("at-limit.csv", 100, 11, 11.0, 10.0, "loaded", 100, 0),
        ("later.csv", 100, 12, 12.0, 1200 / 110, "loaded", 100, 0),
        ("none.csv", 0, 0, None, 10.0, "empty", 0, 0),
        ("worse.csv", 100, 12, 12.0, 10.0, "held", 0, 100),
    ]
    assert (table.read_raw().count(), table.read_held().count()) == (210, 100)


def test_quality_gate_does_not_reread_processed_files(spark, tmp_path):
    table = GatedRawTable(spark, str(tmp_path / "table"), CLEANING_SPEC)
    landing_dir = write_files(tmp_path / "landing", {})
    table.start(create_df(spark, [], RAW_ARROW_SCHEMA))
    Path(landing_dir, "old.csv.gz").write_bytes(gzip.compress(b"ID_EVENTO\nE1\n"))
    table.load(landing_dir)
    # Deliberately corrupt the file so that any attempt to reread it fails.
    Path(landing_dir, "old.csv.gz").write_bytes(b"no longer compressed")
    table.load(
        write_files(tmp_path / "landing", {"new [1].csv": "ID_EVENTO;decision\nE2;x\n"})
    )
    assert collect_sorted_rows(table.read_raw().select("file_name", "event_id")) == [
        ("new [1].csv", "E2"),
        ("old.csv.gz", "E1"),
    ]


def test_quality_gate_exposes_no_rows_from_failed_commit(spark, tmp_path, monkeypatch):
    table = GatedRawTable(spark, str(tmp_path / "table"), CLEANING_SPEC)
    table.start(create_df(spark, [make_incident()], RAW_ARROW_SCHEMA))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(SnapshotTable, "commit", lambda *_, **kwargs: 1 / 0)
        table.load(write_files(tmp_path / "landing", {"a.csv": "ID_EVENTO\nE2\n"}))
    assert (table.read_raw().count(), table.read_held().count()) == (1, 0)
    corrected_csv = "\n".join(
        [
            LANDING_HEADER,
            ";".join(value or "" for value in make_incident("E2").values()),
        ]
    )
    table.load(write_files(tmp_path / "landing", {"a.csv": corrected_csv}))
    assert (table.read_raw().count(), table.read_held().count()) == (2, 0)
