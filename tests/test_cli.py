"""The command-line jobs write their outputs."""

import os

from cellwatch.__main__ import main


def test_cli_jobs_write_outputs(spark, sf0001, tmp_path):
    t = os.path.join(sf0001, "trouble_tickets.parquet")
    s = os.path.join(sf0001, "sector_inventory.parquet")
    r = os.path.join(sf0001, "ticket_exports.parquet")
    out = str(tmp_path)
    assert main(["enrich", "--tickets", t, "--sectors", s, "--out", f"{out}/enriched"]) == 0
    assert main(["current-state", "--tickets", t, "--out", f"{out}/state"]) == 0
    assert main(["ingest-exports", "--records", r, "--out", f"{out}/good", "--quarantine", f"{out}/bad"]) == 0
    assert main(["upsert", "--target", t, "--records", f"{out}/good", "--out", f"{out}/merged"]) == 0
    assert main(["by-day", "--tickets", t, "--sectors", s, "--out", f"{out}/by_day"]) == 0
    assert main(["sites", "--sectors", s, "--out", f"{out}/sites"]) == 0
    state = spark.read.parquet(f"{out}/state")
    assert state.count() == state.select("ticket_id").distinct().count()
    merged = spark.read.parquet(f"{out}/merged")
    assert merged.where("origin = 'export'").count() > 0
    assert spark.read.parquet(f"{out}/enriched").count() == spark.read.parquet(f"{out}/by_day").count()
