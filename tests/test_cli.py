"""End-to-end CLI tests, from JSON Lines input to reports."""

import pytest

from tests.support import collect_column, message, payment
from tillwatch.cli import main
from tillwatch.queries import catalogue
from tillwatch.sources.tables import read_table


def test_json_lines_input_produces_alerts_reports_and_compacted_tables(
    spark, lake, tmp_path, capsys
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    rows = [
        payment(900),
        payment(300, userId="bob"),
        payment(5, "11:00"),
        "not a payment",
    ]
    (input_dir / "messages.jsonl").write_bytes(
        b"\n".join(message(row)["body"] for row in rows)
    )
    source_args = ["--format", "text", "--option", f"path={input_dir}"]

    main(["preview", *source_args])
    assert "not a payment" in capsys.readouterr().out

    main(["run", "--lake", lake.root, *source_args, "--amount-limit", "800"])
    main(["report", "--lake", lake.root])
    assert collect_column(read_table(spark, lake.daily_stats), "maxAnomalyAmount") == [
        900
    ]

    main(["backfill", "--lake", lake.root, "--amount-limit", "100"])
    assert collect_column(read_table(spark, lake.alerts_by_date), "userId") == [
        "ann",
        "bob",
    ]

    main(["compact", "--lake", lake.root, "--dates", "2025-03-03"])
    assert read_table(spark, lake.silver_by_date).count() == 3

    (input_dir / "late.jsonl").write_bytes(
        message(payment(2500, "09:00", userId="cy"))["body"]
    )
    main(["run", "--lake", lake.root, *source_args, "--amount-limit", "800"])
    main(["recover", "--lake", lake.root, "--amount-limit", "100"])
    for later_commands in ([], [["compact"], ["backfill", "--amount-limit", "100"]]):
        for command in [*later_commands, ["report"]]:
            main([*command, "--lake", lake.root])
        assert collect_column(read_table(spark, lake.alerts_by_date), "userId") == [
            "ann",
            "bob",
            "cy",
        ]
        assert collect_column(read_table(spark, lake.daily_stats), "anomalyCount") == [
            3
        ]
    assert [
        read_table(spark, table).count() for table in (lake.silver, lake.silver_by_date)
    ] == [3, 4]


def test_query_command_writes_parquet_output(spark, sample_dir, tmp_path):
    main(["query", "top_users", sample_dir, "--output", str(tmp_path / "out")])
    assert spark.read.parquet(str(tmp_path / "out")).columns == [
        "userId",
        "anomalyCount",
    ]


def test_queries_command_lists_all_queries_with_descriptions(capsys):
    main(["queries"])
    assert [
        line.partition(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(catalogue())


def test_rejects_malformed_option(capsys):
    with pytest.raises(SystemExit):
        main(["preview", "--format", "text", "--option", "path"])
    assert "KEY=VALUE" in capsys.readouterr().err
