import datetime as dt
import logging

import pytest
from pyspark.sql import functions as F

from snapshot_lake import schemas
from snapshot_lake.operators import steps
from snapshot_lake.sinks.catalog import publish_table
from snapshot_lake.sinks.files import write_quoted_csv
from snapshot_lake.sinks.quality import (
    QualityRule,
    quality_location,
    write_with_quality_checks,
)
from snapshot_lake.sources.files import read_quoted_csv
from tests.support import (
    list_data_files,
    create_df,
    create_raw_df,
    raw_row,
    collect_sorted_rows,
    utc,
)


def test_quoted_csv_round_trips_special_characters_and_overwrites_previous_export(
    spark, tmp_path
):
    # Synthetic names covering values that commonly break CSV parsing.
    names = [
        "a\r\nb",
        "\r",
        "\n",
        " x ",
        "\x00",
        '"',
        '""',
        'a\\"',
        "\\",
        "#x",
        "\ufeffa",
        '",',
        "null",
        "😀",
        "x" * 200_000,
        None,
    ]
    numeric_values = {"qtde_teorica": -(2**63), "part_percent": 0.1 + 0.2}
    df = create_df(
        spark,
        [{"indice": name, "acao": name, **numeric_values} for name in names],
        schemas.REFINED_HOLDINGS,
    )
    for _ in range(2):
        write_quoted_csv(df, str(tmp_path))
    assert collect_sorted_rows(
        read_quoted_csv(spark, str(tmp_path), df.schema)
    ) == collect_sorted_rows(df)
    assert all(
        path.read_bytes().startswith(b'"indice","dt_particao",')
        for path in tmp_path.glob("*.csv")
    )


def test_publish_table_adds_column_without_rewriting_files(spark, lake):
    table = lake.table("summary")
    location = lake.path("it's here")
    publish_table(
        create_raw_df(spark, [raw_row()]).select("tipo", "codigo"),
        table,
        location,
        ["tipo"],
    )
    initial_files = list_data_files(location)
    evolved_df = create_raw_df(spark, [raw_row(tipo=None)]).select(
        "tipo", "codigo", F.col("part_percent").alias("Part. (%)")
    )
    publish_table(evolved_df, table, location, ["tipo"])
    assert collect_sorted_rows(spark.table(table), "tipo", "`Part. (%)`") == [
        (None, 1.0),
        ("ON", None),
    ]
    assert initial_files.items() < list_data_files(location).items()


def test_failed_quality_rules_warn_without_dropping_rows(spark, lake, caplog):
    location = lake.path("rows")
    with caplog.at_level(logging.WARNING):
        write_with_quality_checks(
            create_raw_df(spark, [raw_row(), raw_row(tipo=None)]),
            location,
            ["dt_particao"],
        )
    assert spark.read.parquet(location).count() == 2
    results_df = spark.read.parquet(quality_location(location))
    assert collect_sorted_rows(results_df) == [
        ("class_known", 0, True),
        ("class_not_null", 1, False),
        ("has_rows", 2, True),
    ]
    assert "class_not_null" in caplog.text and "class_known" not in caplog.text


def test_quality_rules_are_evaluated_on_empty_input(spark, lake):
    rules = [
        QualityRule("has_weights", F.col("part_percent") > 0, lambda count: count > 0)
    ]
    results_df = write_with_quality_checks(
        create_raw_df(spark, []), lake.path("rows"), ["dt_particao"], rules
    )
    assert collect_sorted_rows(results_df) == [("has_weights", 0, False)]


def test_processing_time_and_age_default_to_current_time(spark):
    start_time = dt.datetime.now(dt.timezone.utc)
    ((processed_at, age_days),) = collect_sorted_rows(
        steps.add_processing_time_and_age(create_raw_df(spark, [raw_row()])),
        "processed_at",
        "dias_desde_pregao",
    )
    assert (
        start_time <= processed_at <= dt.datetime.now(dt.timezone.utc) and age_days == 0
    )


def test_apply_step_accepts_name_or_callable(spark):
    df = create_raw_df(spark, [raw_row()])
    timestamped_df = steps.apply_step(
        df, "stamp_processing_time", now=utc("2025-07-31 12:00"), column="timestamp"
    )
    selected_df = steps.apply_step(
        timestamped_df,
        lambda input_df, column: input_df.select(column),
        column="timestamp",
    )
    assert collect_sorted_rows(selected_df) == [(utc("2025-07-31 12:00"),)]
    with pytest.raises(ValueError, match="Unknown step"):
        steps.apply_step(df, "polish")


def test_rename_and_select_treat_column_names_literally(spark):
    renamed_df = steps.rename_columns(
        create_raw_df(spark, [raw_row()]), schemas.NORMALIZED_TO_SOURCE_NAMES
    )
    assert collect_sorted_rows(
        steps.select_columns(renamed_df, ["Part. (%)", "Código"])
    ) == [(1.0, "ALFA3")]
    with pytest.raises(ValueError, match="Codigo"):
        steps.rename_columns(renamed_df, {"Codigo": "codigo"})


def test_apply_sql_resolves_aliases_without_leaking_temp_views(spark):
    query = "WITH own AS (FROM t) SELECT codigo FROM own WHERE codigo RLIKE '^[A-Z]{4}' AND tipo = :tipo -- a comment"
    df = create_raw_df(spark, [raw_row(), raw_row(tipo="PN")])
    assert collect_sorted_rows(steps.apply_sql(query, {"t": df}, tipo="ON")) == [
        ("ALFA3",)
    ]
    assert not spark.catalog.tableExists("t")
