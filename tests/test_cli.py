"""The command-line entry runs a whole reconciliation and prints its manifest."""

from ledgerlens.__main__ import main


def test_cli_writes_a_run(spark, small, scratch, capsys):
    main(["--folder", small, "--output", f"{scratch}/out", "--run-id", "20260701_020000"])
    lines = [l.split("\t") for l in capsys.readouterr().out.strip().splitlines()]
    outputs = {name: int(rows) for _, name, rows in lines}
    assert set(outputs) == {"alerts", "anomalies", "classified", "invalid_amounts", "narrative", "orphans", "summary"}
    assert outputs["narrative"] == 1 and outputs["summary"] == 1 and outputs["classified"] > 0
