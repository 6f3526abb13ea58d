"""Feed jobs whose source file is replaced under the same name between two runs, or isn't."""

import glob
import os
import shutil

import pyarrow.parquet as pq
import pytest
from comparison import TABLES, spark_rows
from conftest import data_dir

from shelflife.plans import jobs


@pytest.fixture
def scale(job):
    return "sf0.01" if job == "streaming_claim_spikes" else "sf0.001"  # smaller tables have no spike


@pytest.fixture
def folder(tmp_path, scale):
    """The five tables, of the two feeds only the first half."""
    os.makedirs(tmp_path / "tables")
    for table in TABLES:
        rows = pq.read_table(f"{data_dir(scale)}/{table}.parquet")
        pq.write_table(rows.slice(0, len(rows) // 2) if "loaded_at" in rows.column_names else rows, tmp_path / f"tables/{table}.parquet")
    return str(tmp_path / "tables")


def replace_feeds(folder, scale):
    for table in ("store_sales", "warranty"):
        shutil.copyfile(f"{data_dir(scale)}/{table}.parquet", f"{folder}/{table}.parquet")


@pytest.mark.parametrize("job", [
    "incremental_sales_load", "incremental_warranty_load", "streaming_first_seen_sales", "streaming_daily_revenue",
    "streaming_store_weekly_units", "streaming_claim_spikes", "streaming_claim_sale_join", "full_refresh"])
def test_a_replaced_file_is_read_and_an_unchanged_one_is_not_read_again(spark, folder, tmp_path, scale, job):
    def run(state):
        rows = spark_rows(getattr(jobs, job)(spark, folder, str(tmp_path / state)))
        return rows, sorted(glob.glob(f"{tmp_path / state}/**/offsets/[0-9]*", recursive=True))

    half, batches = run("kept")
    if job != "full_refresh":
        assert run("kept") == (half, batches)
    replace_feeds(folder, scale)
    whole, _ = run("kept")
    assert whole == run("new")[0] != half
